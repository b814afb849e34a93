-- The 1000 passengers with most distinct confirmed flights on KL departures from the Netherlands.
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
per AS (
    SELECT uci, CAST(count(DISTINCT flight_id) AS BIGINT) AS flights,
           CAST(count(DISTINCT destinationCountry) AS BIGINT) AS countries
    FROM legs GROUP BY uci
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, uci) AS INTEGER) AS rank, uci, flights, countries
FROM per ORDER BY rank LIMIT 1000
