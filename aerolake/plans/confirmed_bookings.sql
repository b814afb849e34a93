-- Pairs whose newest status is exactly CONFIRMED.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
)
SELECT uci, bookingStatus, flight_id, event_ts AT TIME ZONE 'UTC' AS event_ts
FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED'
