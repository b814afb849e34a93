-- Confirmed legs of each passenger chained into trips.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id
                                 ORDER BY event_ts DESC NULLS LAST, bookingStatus ASC NULLS LAST) AS rn
    FROM status_history
),
conf AS (SELECT uci, flight_id FROM ranked WHERE rn = 1 AND bookingStatus = 'CONFIRMED' AND uci IS NOT NULL),
legs AS (
    SELECT c.uci, c.flight_id, f.originAirport, f.destinationAirport,
           f.departureDate AT TIME ZONE 'UTC' AS dep, f.arrivalDate AT TIME ZONE 'UTC' AS arr
    FROM conf c JOIN flight_store f ON f.flight_id = c.flight_id
    WHERE f.departureDate IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN originAirport = lag(destinationAirport) OVER w
                    AND lag(arr) OVER w IS NOT NULL
                    AND dep >= lag(arr) OVER w
                    AND dep <= lag(arr) OVER w + INTERVAL 24 HOUR
               THEN 0 ELSE 1 END AS new_trip
    FROM legs WINDOW w AS (PARTITION BY uci ORDER BY dep, flight_id)
),
trips AS (
    SELECT *, sum(new_trip) OVER (PARTITION BY uci ORDER BY dep, flight_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
    FROM marked
)
SELECT uci, flight_id, CAST(trip_no AS INTEGER) AS trip_no,
       CAST(row_number() OVER (PARTITION BY uci, trip_no ORDER BY dep, flight_id) AS INTEGER) AS leg_no
FROM trips
