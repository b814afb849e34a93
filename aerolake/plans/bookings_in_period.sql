-- Current rows whose newest event lies between 2019-04-01 and 2019-06-30, both at 00:00 UTC.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
)
SELECT uci, bookingStatus, flight_id, event_ts AT TIME ZONE 'UTC' AS event_ts
FROM ranked
WHERE rn = 1
  AND event_ts AT TIME ZONE 'UTC' >= TIMESTAMP '2019-04-01 00:00:00'
  AND event_ts AT TIME ZONE 'UTC' <= TIMESTAMP '2019-06-30 00:00:00'
