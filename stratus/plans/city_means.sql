-- Unrounded mean temperature and feels-like temperature per city name.
SELECT l.city,
       CAST(sum(o.temperature) AS DOUBLE) / count(o.temperature) AS avg_temperature,
       CAST(sum(o.feels_like) AS DOUBLE) / count(o.feels_like) AS avg_feels_like
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
GROUP BY l.city
