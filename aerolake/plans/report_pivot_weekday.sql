-- Confirmed legs per destination country and season with one column per local weekday.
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
)
SELECT destinationCountry, season,
       CAST(count(*) FILTER (WHERE dayOfWeek = 1) AS BIGINT) AS sun,
       CAST(count(*) FILTER (WHERE dayOfWeek = 2) AS BIGINT) AS mon,
       CAST(count(*) FILTER (WHERE dayOfWeek = 3) AS BIGINT) AS tue,
       CAST(count(*) FILTER (WHERE dayOfWeek = 4) AS BIGINT) AS wed,
       CAST(count(*) FILTER (WHERE dayOfWeek = 5) AS BIGINT) AS thu,
       CAST(count(*) FILTER (WHERE dayOfWeek = 6) AS BIGINT) AS fri,
       CAST(count(*) FILTER (WHERE dayOfWeek = 7) AS BIGINT) AS sat,
       CAST(count(*) FILTER (WHERE dayOfWeek IS NULL) AS BIGINT) AS unknown,
       CAST(count(*) AS BIGINT) AS total
FROM legs GROUP BY destinationCountry, season
