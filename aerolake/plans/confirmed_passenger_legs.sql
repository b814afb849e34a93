-- Confirmed legs of KL flights from the Netherlands with calendar and passenger details.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
f AS (
    SELECT flight_id, destinationCountry,
           (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS ld
    FROM flight_store WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
)
SELECT r.uci, r.flight_id, r.event_ts AT TIME ZONE 'UTC' AS event_ts, f.destinationCountry,
       CAST(dayofweek(f.ld) + 1 AS INTEGER) AS dayOfWeek,
       CASE WHEN month(f.ld) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(f.ld) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(f.ld) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter' END AS season,
       p.age, p.passengerType
FROM ranked r JOIN f ON f.flight_id = r.flight_id JOIN passenger_store p ON p.uci = r.uci
WHERE r.rn = 1 AND r.bookingStatus = 'CONFIRMED'
