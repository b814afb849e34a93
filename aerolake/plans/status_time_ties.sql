-- Pairs whose newest known time holds two or more distinct statuses (NULL counts as one).
WITH at_time AS (
    SELECT uci, flight_id, event_ts,
           count(DISTINCT bookingStatus) + max(CASE WHEN bookingStatus IS NULL THEN 1 ELSE 0 END) AS statuses,
           min(bookingStatus) AS chosen
    FROM status_history WHERE event_ts IS NOT NULL GROUP BY uci, flight_id, event_ts
),
newest AS (SELECT *, row_number() OVER (PARTITION BY uci, flight_id ORDER BY event_ts DESC) AS rn FROM at_time)
SELECT uci, flight_id, event_ts AT TIME ZONE 'UTC' AS event_ts, CAST(statuses AS BIGINT) AS statuses, chosen
FROM newest WHERE rn = 1 AND statuses >= 2
