-- Confirmed legs of KL flights from the Netherlands per destination country.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
f AS (
    SELECT flight_id, destinationCountry, (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS ld
    FROM flight_store WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
),
legs AS (
    SELECT f.destinationCountry,
           p.passengerType, p.age
    FROM ranked r JOIN f ON f.flight_id = r.flight_id JOIN passenger_store p ON p.uci = r.uci
    WHERE r.rn = 1 AND r.bookingStatus = 'CONFIRMED'
),
grouped AS (
    SELECT destinationCountry,
           CAST(count(*) AS BIGINT) AS number_of_passengers,
           CAST(count(*) FILTER (WHERE passengerType = 'ADT') AS BIGINT) AS number_of_adults,
           CAST(count(*) FILTER (WHERE passengerType = 'CHD') AS BIGINT) AS number_of_children,
           CAST(sum(age) AS BIGINT) AS age_sum,
           CAST(count(age) AS BIGINT) AS age_count
    FROM legs GROUP BY destinationCountry
)
SELECT destinationCountry, number_of_passengers, number_of_adults, number_of_children,
       CASE WHEN age_count > 0 THEN
           sign(age_sum) * ((200 * abs(age_sum) + age_count) // (2 * age_count)) / 100.0
       END AS average_age
FROM grouped
ORDER BY number_of_passengers DESC, destinationCountry NULLS LAST
