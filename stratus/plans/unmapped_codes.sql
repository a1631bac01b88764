-- Codes of joined rows that have a code but no description, most first.
SELECT o.weather_code, count(*) AS count
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
WHERE o.weather_description IS NULL AND o.weather_code IS NOT NULL
GROUP BY o.weather_code
ORDER BY count DESC, o.weather_code
