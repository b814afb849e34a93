-- Each pair's status at 2019-06-01 00:00 UTC, from events up to that instant.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
    WHERE event_ts IS NOT NULL AND event_ts AT TIME ZONE 'UTC' <= TIMESTAMP '2019-06-01 00:00:00'
)
SELECT uci, bookingStatus, flight_id, event_ts AT TIME ZONE 'UTC' AS event_ts
FROM ranked WHERE rn = 1
