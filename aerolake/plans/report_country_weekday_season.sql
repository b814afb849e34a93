-- Confirmed passenger-legs of KL flights leaving the Netherlands, by destination
-- country, local weekday (1 = Sunday) and northern season, over the stored tables.
WITH ranked AS (
    SELECT uci, bookingStatus, flight_id, event_ts,
           row_number() OVER (PARTITION BY uci, flight_id
                              ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
confirmed AS (
    SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED'
),
flights AS (
    SELECT flight_id, destinationCountry,
           (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS local_departure
    FROM flight_store
    WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
),
legs AS (
    SELECT f.destinationCountry,
           CAST(dayofweek(f.local_departure) + 1 AS INTEGER) AS dayOfWeek,
           CASE WHEN month(f.local_departure) BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month(f.local_departure) BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month(f.local_departure) BETWEEN 9 AND 11 THEN 'Autumn'
                ELSE 'Winter' END AS season,
           p.passengerType, p.age
    FROM confirmed c
    JOIN flights f ON f.flight_id = c.flight_id
    JOIN passenger_store p ON p.uci = c.uci
),
grouped AS (
    SELECT destinationCountry, dayOfWeek, season,
           CAST(count(*) AS BIGINT) AS number_of_passengers,
           CAST(count(*) FILTER (WHERE passengerType = 'ADT') AS BIGINT) AS number_of_adults,
           CAST(count(*) FILTER (WHERE passengerType = 'CHD') AS BIGINT) AS number_of_children,
           CAST(sum(age) AS BIGINT) AS age_sum,
           CAST(count(age) AS BIGINT) AS age_count
    FROM legs
    GROUP BY destinationCountry, dayOfWeek, season
)
SELECT destinationCountry, dayOfWeek, season,
       number_of_passengers, number_of_adults, number_of_children,
       CASE WHEN age_count > 0 THEN
           sign(age_sum) * ((200 * abs(age_sum) + age_count) // (2 * age_count)) / 100.0
       END AS average_age
FROM grouped
ORDER BY number_of_passengers DESC, destinationCountry NULLS LAST, dayOfWeek NULLS LAST, season NULLS LAST
