-- Joined rows per city name, most first.
SELECT l.city, count(*) AS count
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
GROUP BY l.city
ORDER BY count DESC, l.city
