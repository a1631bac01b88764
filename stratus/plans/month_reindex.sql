-- The city-by-month table restricted to January through April, every city kept.
WITH j AS (
  SELECT l.city, o.observed_at, o.temperature, month(timezone('UTC', o.observed_at)) AS m,
         o.temperature * 1.8 + 32 AS tf
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.observed_at IS NOT NULL AND o.temperature IS NOT NULL
)
SELECT city,
       (CAST(sum(temperature) FILTER (WHERE m = 1) AS DOUBLE) / count(temperature) FILTER (WHERE m = 1)) AS "January",
       (CAST(sum(temperature) FILTER (WHERE m = 2) AS DOUBLE) / count(temperature) FILTER (WHERE m = 2)) AS "February",
       (CAST(sum(temperature) FILTER (WHERE m = 3) AS DOUBLE) / count(temperature) FILTER (WHERE m = 3)) AS "March",
       (CAST(sum(temperature) FILTER (WHERE m = 4) AS DOUBLE) / count(temperature) FILTER (WHERE m = 4)) AS "April"
FROM j GROUP BY city
