-- Stored flights per operating and different marketing carrier.
SELECT operatingAirline, marketingAirline, CAST(count(*) AS BIGINT) AS flights
FROM flight_store
WHERE operatingAirline IS NOT NULL AND marketingAirline IS NOT NULL AND operatingAirline <> marketingAirline
GROUP BY ALL
