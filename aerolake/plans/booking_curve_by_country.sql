-- Passengers held at every whole week before departure, by looking up the newest event at each instant.
WITH departed AS (
    SELECT flight_id, departureDate, destinationCountry FROM flight_store
    WHERE operatingAirline = 'KL' AND originCountry = 'Netherlands'
      AND departureDate <= (SELECT max(event_ts) FROM status_history)
),
events AS (
    SELECT h.uci, h.flight_id, h.event_ts, h.bookingStatus, d.departureDate, d.destinationCountry
    FROM status_history h JOIN departed d ON d.flight_id = h.flight_id
    WHERE h.uci IS NOT NULL AND h.event_ts IS NOT NULL
),
instants AS (
    SELECT e.*, w.k FROM events e JOIN (SELECT unnest(range(0, 120)) AS k) w
      ON e.event_ts <= e.departureDate - to_hours(168 * w.k)
),
newest AS (
    SELECT *, row_number() OVER (PARTITION BY uci, flight_id, k ORDER BY event_ts DESC, bookingStatus ASC NULLS LAST) AS rn
    FROM instants
)
SELECT destinationCountry, CAST(k AS INTEGER) AS weeks_before, CAST(count(*) AS BIGINT) AS passengers
FROM newest WHERE rn = 1 AND bookingStatus = 'CONFIRMED' GROUP BY destinationCountry, k
