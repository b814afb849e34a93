-- Confirmed passenger-legs per route, carrier, week of local departure and season.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL),
legs AS (
    SELECT f.*, (f.departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(f.originTimezone) AS BIGINT)) AS dep
    FROM conf c JOIN flight_store f ON f.flight_id = c.flight_id JOIN passenger_store p ON p.uci = c.uci
)
SELECT originAirport, destinationAirport, operatingAirline, CAST(date_trunc('week', dep) AS DATE) AS week,
       CASE WHEN month(dep) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(dep) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(dep) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter' END AS season,
       CAST(count(*) AS BIGINT) AS passengers, CAST(count(DISTINCT flight_id) AS BIGINT) AS flights
FROM legs GROUP BY ALL
