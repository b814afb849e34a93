-- Stored KL flights leaving the Netherlands.
SELECT flight_id, originAirport, destinationAirport,
       departureDate AT TIME ZONE 'UTC' AS departureDate, arrivalDate AT TIME ZONE 'UTC' AS arrivalDate,
       operatingAirline, operatingFlightNumber, operatingFlightSuffix,
       marketingAirline, marketingFlightNumber, marketingFlightSuffix,
       originCountry, originTimezone, destinationCountry, destinationTimezone
FROM flight_store
WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
