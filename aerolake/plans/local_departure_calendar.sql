-- Local departure (offset truncated to whole hours), weekday (1 = Sunday) and season of every flight.
WITH t AS (
    SELECT flight_id,
           (departureDate AT TIME ZONE 'UTC') + to_hours(CAST(trunc(originTimezone) AS BIGINT)) AS localDeparture
    FROM flight_store
)
SELECT flight_id, localDeparture,
       CAST(dayofweek(localDeparture) + 1 AS INTEGER) AS dayOfWeek,
       CASE WHEN month(localDeparture) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(localDeparture) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(localDeparture) BETWEEN 9 AND 11 THEN 'Autumn'
            ELSE 'Winter' END AS season
FROM t
