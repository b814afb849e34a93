-- Distinct timed status events per destination country and Monday-starting UTC week.
WITH rows AS (SELECT DISTINCT * FROM status_history WHERE event_ts IS NOT NULL)
SELECT f.destinationCountry, CAST(date_trunc('week', r.event_ts AT TIME ZONE 'UTC') AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE r.bookingStatus = 'CONFIRMED') AS BIGINT) AS confirmations,
       CAST(count(*) FILTER (WHERE r.bookingStatus = 'CANCELLED') AS BIGINT) AS cancellations
FROM rows r JOIN flight_store f ON f.flight_id = r.flight_id
WHERE f.operatingAirline = 'KL' AND f.originCountry = 'Netherlands'
GROUP BY ALL
