-- Mean Fahrenheit temperature per city name and meteorological season.
WITH j AS (
  SELECT l.city, o.observed_at, o.temperature, month(timezone('UTC', o.observed_at)) AS m,
         o.temperature * 1.8 + 32 AS tf
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.observed_at IS NOT NULL AND o.temperature IS NOT NULL
)
SELECT city,
       (CAST(sum(tf) FILTER (WHERE m IN (9, 10, 11)) AS DOUBLE) / count(tf) FILTER (WHERE m IN (9, 10, 11))) AS "Fall",
       (CAST(sum(tf) FILTER (WHERE m IN (12, 1, 2)) AS DOUBLE) / count(tf) FILTER (WHERE m IN (12, 1, 2))) AS "Winter",
       (CAST(sum(tf) FILTER (WHERE m IN (3, 4, 5)) AS DOUBLE) / count(tf) FILTER (WHERE m IN (3, 4, 5))) AS "Spring",
       (CAST(sum(tf) FILTER (WHERE m IN (6, 7, 8)) AS DOUBLE) / count(tf) FILTER (WHERE m IN (6, 7, 8))) AS "Summer"
FROM j GROUP BY city
