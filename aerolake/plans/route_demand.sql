-- Confirmed passenger-legs per route and operating carrier, all carriers and origins.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL)
SELECT f.originAirport, f.destinationAirport, f.operatingAirline,
       min(f.originCountry) AS originCountry, min(f.destinationCountry) AS destinationCountry,
       CAST(count(*) AS BIGINT) AS passengers, CAST(count(DISTINCT f.flight_id) AS BIGINT) AS flights
FROM conf c JOIN flight_store f ON f.flight_id = c.flight_id JOIN passenger_store p ON p.uci = c.uci
GROUP BY f.originAirport, f.destinationAirport, f.operatingAirline
