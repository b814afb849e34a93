-- Consecutive status pairs per passenger and flight over distinct history rows.
WITH d AS (SELECT DISTINCT * FROM status_history),
steps AS (
    SELECT uci, flight_id,
           lag(bookingStatus) OVER w AS from_status, bookingStatus AS to_status,
           row_number() OVER w AS pos
    FROM d WINDOW w AS (PARTITION BY uci, flight_id ORDER BY event_ts ASC NULLS LAST, bookingStatus ASC NULLS LAST)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT (uci, flight_id)) AS BIGINT) AS pairs
FROM steps WHERE pos > 1 GROUP BY from_status, to_status
