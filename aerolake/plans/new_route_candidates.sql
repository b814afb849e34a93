-- Airport pairs joined by trips of several legs but by no stored flight.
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
),
ends AS (
    SELECT t.uci, t.trip_no, count(*) AS legs,
           first(t.originAirport ORDER BY t.dep, t.flight_id) AS o, last(t.destinationAirport ORDER BY t.dep, t.flight_id) AS d,
           first(f.originCountry ORDER BY t.dep, t.flight_id) AS oc, last(f.destinationCountry ORDER BY t.dep, t.flight_id) AS dc
    FROM trips t JOIN flight_store f ON f.flight_id = t.flight_id GROUP BY t.uci, t.trip_no
)
SELECT o AS originAirport, d AS destinationAirport, min(oc) AS originCountry, min(dc) AS destinationCountry,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT uci) AS BIGINT) AS passengers
FROM ends
WHERE legs > 1 AND o <> d
  AND NOT EXISTS (SELECT 1 FROM flight_store f WHERE f.originAirport = o AND f.destinationAirport = d)
GROUP BY o, d
