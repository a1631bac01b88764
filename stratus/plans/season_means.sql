-- Mean Fahrenheit temperature per meteorological season, warmest first.
WITH j AS (
  SELECT CASE WHEN month(timezone('UTC', o.observed_at)) IN (12, 1, 2) THEN 'Winter'
              WHEN month(timezone('UTC', o.observed_at)) IN (3, 4, 5) THEN 'Spring'
              WHEN month(timezone('UTC', o.observed_at)) IN (6, 7, 8) THEN 'Summer'
              ELSE 'Fall' END AS season,
         o.temperature * 1.8 + 32 AS tf
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.observed_at IS NOT NULL
)
SELECT season, CAST(sum(tf) AS DOUBLE) / count(tf) AS avg_temperature_f
FROM j GROUP BY season
ORDER BY avg_temperature_f DESC NULLS LAST, season
