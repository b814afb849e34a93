-- History rows without a stored flight, and without a stored passenger.
SELECT 'no_flight' AS kind, CAST(count(*) AS BIGINT) AS rows
FROM status_history h WHERE NOT EXISTS (SELECT 1 FROM flight_store f WHERE f.flight_id = h.flight_id)
UNION ALL
SELECT 'no_passenger' AS kind, CAST(count(*) AS BIGINT) AS rows
FROM status_history h
WHERE h.uci IS NULL OR NOT EXISTS (SELECT 1 FROM passenger_store p WHERE p.uci = h.uci)
