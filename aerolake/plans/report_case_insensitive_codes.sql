-- Weekday and season report matching codes without regard to case or surrounding white space.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
f AS (
    SELECT flight_id, destinationCountry, (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS ld
    FROM flight_store WHERE upper(regexp_replace(operatingAirline, '^\s+|\s+$', '', 'g')) = 'KL' AND upper(regexp_replace(originCountry, '^\s+|\s+$', '', 'g')) = 'NETHERLANDS'
),
legs AS (
    SELECT f.destinationCountry,
           CAST(dayofweek(f.ld) + 1 AS INTEGER) AS dayOfWeek,
           CASE WHEN month(f.ld) BETWEEN 3 AND 5 THEN 'Spring'
                WHEN month(f.ld) BETWEEN 6 AND 8 THEN 'Summer'
                WHEN month(f.ld) BETWEEN 9 AND 11 THEN 'Autumn'
                ELSE 'Winter' END AS season,
           p.passengerType, p.age
    FROM ranked r JOIN f ON f.flight_id = r.flight_id JOIN passenger_store p ON p.uci = r.uci
    WHERE r.rn = 1 AND upper(regexp_replace(r.bookingStatus, '^\s+|\s+$', '', 'g')) = 'CONFIRMED'
),
grouped AS (
    SELECT destinationCountry, dayOfWeek, season,
           CAST(count(*) AS BIGINT) AS number_of_passengers,
           CAST(count(*) FILTER (WHERE upper(regexp_replace(passengerType, '^\s+|\s+$', '', 'g')) = 'ADT') AS BIGINT) AS number_of_adults,
           CAST(count(*) FILTER (WHERE upper(regexp_replace(passengerType, '^\s+|\s+$', '', 'g')) = 'CHD') AS BIGINT) AS number_of_children,
           CAST(sum(age) AS BIGINT) AS age_sum,
           CAST(count(age) AS BIGINT) AS age_count
    FROM legs GROUP BY destinationCountry, dayOfWeek, season
)
SELECT destinationCountry, dayOfWeek, season, number_of_passengers, number_of_adults, number_of_children,
       CASE WHEN age_count > 0 THEN
           sign(age_sum) * ((200 * abs(age_sum) + age_count) // (2 * age_count)) / 100.0
       END AS average_age
FROM grouped
ORDER BY number_of_passengers DESC, destinationCountry NULLS LAST, dayOfWeek NULLS LAST, season NULLS LAST
