-- The five city names with the lowest mean Fahrenheit temperature.
WITH m AS (
  SELECT l.city, CAST(sum(o.temperature * 1.8 + 32) AS DOUBLE) / count(o.temperature) AS avg_temperature_f
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id GROUP BY l.city
)
SELECT CAST(row_number() OVER (ORDER BY avg_temperature_f ASC NULLS LAST, city) AS INTEGER) AS rank, city, avg_temperature_f
FROM m
ORDER BY avg_temperature_f ASC NULLS LAST, city
LIMIT 5
