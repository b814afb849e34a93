-- Days from a pair's first event to departure for confirmed legs, per destination country.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
f AS (
    SELECT flight_id, destinationCountry, departureDate,
           (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS ld
    FROM flight_store WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
),
legs AS (
    SELECT r.uci, r.flight_id, r.event_ts, f.destinationCountry, f.departureDate, f.ld,
           CAST(dayofweek(f.ld) + 1 AS INTEGER) AS dayOfWeek,
           CASE WHEN month(f.ld) BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month(f.ld) BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month(f.ld) BETWEEN 9 AND 11 THEN 'Autumn'
                ELSE 'Winter' END AS season,
           p.passengerType, p.age
    FROM ranked r JOIN f ON f.flight_id = r.flight_id JOIN passenger_store p ON p.uci = r.uci
    WHERE r.rn = 1 AND r.bookingStatus = 'CONFIRMED'
),
first_event AS (
    SELECT uci, flight_id, min(event_ts) AS first_ts FROM status_history
    WHERE event_ts IS NOT NULL AND uci IS NOT NULL GROUP BY uci, flight_id
),
timed AS (
    SELECT l.destinationCountry,
           (epoch_us(l.departureDate) - epoch_us(e.first_ts)) / 86400000000.0 AS lead_days
    FROM legs l JOIN first_event e ON e.uci = l.uci AND e.flight_id = l.flight_id
    WHERE l.departureDate IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY destinationCountry ORDER BY lead_days) AS pos,
           count(*) OVER (PARTITION BY destinationCountry) AS n
    FROM timed
)
SELECT destinationCountry, CAST(count(*) AS BIGINT) AS legs, avg(lead_days) AS avg_lead_days,
       min(lead_days) AS min_lead_days, max(lead_days) AS max_lead_days,
       min(lead_days) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lead_days
FROM ordered GROUP BY destinationCountry
