-- Stored passengers whose age is implausible or contradicts their type.
SELECT uci, age, passengerType,
       CASE WHEN age < 0 OR age > 120 THEN 'implausible_age' ELSE 'type_age_mismatch' END AS reason
FROM passenger_store
WHERE age IS NOT NULL AND (
      age < 0 OR age > 120
   OR (passengerType = 'ADT' AND age < 12)
   OR (passengerType = 'CHD' AND (age < 2 OR age > 11))
   OR (passengerType = 'INF' AND age > 1))
