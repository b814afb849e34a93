-- Share of current pairs on KL flights from the Netherlands that are cancelled.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
)
SELECT f.destinationCountry, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE r.bookingStatus = 'CONFIRMED') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE r.bookingStatus = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE r.bookingStatus = 'CANCELLED') AS DOUBLE) / count(*) AS cancel_rate
FROM ranked r JOIN flight_store f ON f.flight_id = r.flight_id
WHERE r.rn = 1 AND f.operatingAirline = 'KL' AND f.originCountry = 'Netherlands'
GROUP BY f.destinationCountry
