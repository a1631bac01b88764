-- Rows per city name and exact weather description, most frequent first within a city.
SELECT l.city, o.weather_description, count(*) AS count
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
GROUP BY l.city, o.weather_description
ORDER BY l.city, count DESC, o.weather_description NULLS LAST
