-- The twenty destination airports with most current confirmed passenger-legs, any carrier.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
)
SELECT f.destinationAirport, CAST(count(*) AS DOUBLE) AS approx_legs
FROM ranked r JOIN flight_store f ON f.flight_id = r.flight_id
WHERE r.rn = 1 AND r.bookingStatus = 'CONFIRMED' AND r.uci IS NOT NULL AND f.destinationAirport IS NOT NULL
GROUP BY f.destinationAirport
ORDER BY approx_legs DESC, f.destinationAirport
LIMIT 20
