-- Mean temperature per city name and calendar month, years pooled.
SELECT l.city, monthname(timezone('UTC', o.observed_at)) AS month,
       CAST(month(timezone('UTC', o.observed_at)) AS INTEGER) AS month_number,
       CAST(sum(o.temperature) AS DOUBLE) / count(o.temperature) AS avg_temperature
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
WHERE o.observed_at IS NOT NULL
GROUP BY 1, 2, 3
