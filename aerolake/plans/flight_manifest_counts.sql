-- Confirmed passengers per stored flight of any carrier, by passenger type.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL)
SELECT f.flight_id, f.departureDate AT TIME ZONE 'UTC' AS departureDate, f.originAirport, f.destinationAirport,
       f.operatingAirline,
       CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE p.passengerType = 'ADT') AS BIGINT) AS adults,
       CAST(count(*) FILTER (WHERE p.passengerType = 'CHD') AS BIGINT) AS children,
       CAST(count(*) FILTER (WHERE p.passengerType = 'INF') AS BIGINT) AS infants,
       CAST(count(*) FILTER (WHERE p.age IS NULL) AS BIGINT) AS unknown_age
FROM conf c JOIN passenger_store p ON p.uci = c.uci JOIN flight_store f ON f.flight_id = c.flight_id
GROUP BY f.flight_id, f.departureDate, f.originAirport, f.destinationAirport, f.operatingAirline
