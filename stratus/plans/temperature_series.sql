-- Mean temperature per city name and hour, in time order.
SELECT l.city, o.observed_at, CAST(sum(o.temperature) AS DOUBLE) / count(o.temperature) AS avg_temperature
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
WHERE o.observed_at IS NOT NULL AND o.temperature IS NOT NULL
GROUP BY l.city, o.observed_at
ORDER BY l.city, o.observed_at
