-- Confirmed legs per destination country and age band, with the band's share of the country.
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
banded AS (
    SELECT destinationCountry,
           CASE WHEN age IS NULL THEN 'unknown'
                WHEN age < 0 OR age > 120 THEN 'invalid'
                WHEN age <= 1 THEN '0-1' WHEN age <= 11 THEN '2-11' WHEN age <= 17 THEN '12-17'
                WHEN age <= 29 THEN '18-29' WHEN age <= 44 THEN '30-44' WHEN age <= 64 THEN '45-64'
                ELSE '65-120' END AS band
    FROM legs
),
counted AS (SELECT destinationCountry, band, CAST(count(*) AS BIGINT) AS legs FROM banded GROUP BY ALL)
SELECT destinationCountry, band, legs,
       CAST(legs AS DOUBLE) / sum(legs) OVER (PARTITION BY destinationCountry) AS share
FROM counted
