-- Per UTC day of the latest event, the destination country with most current confirmed legs.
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
per_day AS (
    SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, destinationCountry, CAST(count(*) AS BIGINT) AS n
    FROM legs WHERE event_ts IS NOT NULL AND destinationCountry IS NOT NULL GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, destinationCountry) AS pick FROM per_day)
SELECT day, destinationCountry, n AS number_of_passengers FROM best WHERE pick = 1
