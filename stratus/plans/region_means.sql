-- Mean Fahrenheit temperature per region, warmest first.
SELECT r.region, CAST(sum(o.temperature * 1.8 + 32) AS DOUBLE) / count(o.temperature) AS avg_temperature_f
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
JOIN city_region r ON r.city = l.city
GROUP BY r.region
ORDER BY avg_temperature_f DESC NULLS LAST, r.region
