-- Dense rank of destination countries by confirmed legs within each season and weekday.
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
report AS (
    SELECT destinationCountry, dayOfWeek, season,
           CAST(count(*) AS BIGINT) AS number_of_passengers,
           CAST(count(*) FILTER (WHERE passengerType = 'ADT') AS BIGINT) AS number_of_adults,
           CAST(count(*) FILTER (WHERE passengerType = 'CHD') AS BIGINT) AS number_of_children,
           CASE WHEN count(age) > 0 THEN sign(sum(age)) * ((200 * abs(sum(age)) + count(age)) // (2 * count(age))) / 100.0 END AS average_age
    FROM legs GROUP BY destinationCountry, dayOfWeek, season
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY season, dayOfWeek ORDER BY number_of_passengers DESC) AS INTEGER) AS rank
FROM report
ORDER BY season NULLS LAST, dayOfWeek NULLS LAST, rank, destinationCountry NULLS LAST
