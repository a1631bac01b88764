-- Missing descriptions per code before and after filling code 95 with 'Thunderstorm'.
SELECT o.weather_code, count(*) AS missing_before,
       count(*) FILTER (WHERE o.weather_code <> 95) AS missing_after
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
WHERE o.weather_description IS NULL AND o.weather_code IS NOT NULL
GROUP BY o.weather_code
ORDER BY missing_before DESC, o.weather_code
