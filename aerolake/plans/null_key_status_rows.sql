-- Rows and distinct rows per pattern of NULL key parts in the history.
WITH d AS (SELECT uci, bookingStatus, flight_id, event_ts, count(*) AS n FROM status_history GROUP BY ALL)
SELECT uci IS NULL AS null_uci, bookingStatus IS NULL AS null_status, flight_id IS NULL AS null_flight,
       event_ts IS NULL AS null_time, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM d GROUP BY ALL
