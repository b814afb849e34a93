-- Pairs of confirmed legs of one passenger whose flights are in the air together.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL),
legs AS (
    SELECT c.uci, f.flight_id, f.departureDate AS dep, f.arrivalDate AS arr
    FROM conf c JOIN flight_store f ON f.flight_id = c.flight_id WHERE f.departureDate < f.arrivalDate
)
SELECT a.uci, a.flight_id, b.flight_id AS other_flight_id,
       greatest(a.dep, b.dep) AS overlap_start, least(a.arr, b.arr) AS overlap_end
FROM legs a JOIN legs b ON a.uci = b.uci AND a.flight_id < b.flight_id AND a.dep < b.arr AND b.dep < a.arr
