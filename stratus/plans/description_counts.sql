-- Joined rows per exact weather description, NULL included, most first.
SELECT o.weather_description, count(*) AS count
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
GROUP BY o.weather_description
ORDER BY count DESC, o.weather_description NULLS LAST
