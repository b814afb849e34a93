-- The 100 stored flights with most confirmed passengers.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL),
per AS (
    SELECT f.flight_id, CAST(count(*) AS BIGINT) AS passengers
    FROM conf c JOIN passenger_store p ON p.uci = c.uci JOIN flight_store f ON f.flight_id = c.flight_id
    GROUP BY f.flight_id
)
SELECT CAST(row_number() OVER (ORDER BY passengers DESC, flight_id) AS INTEGER) AS rank, flight_id, passengers
FROM per ORDER BY rank LIMIT 100
