-- Every observation with exact Fahrenheit temperature and feels-like values.
SELECT id, location_id, observed_at, temperature, CAST(temperature * 1.8 + 32 AS DOUBLE) AS temperature_f,
       feels_like, CAST(feels_like * 1.8 + 32 AS DOUBLE) AS feels_like_f
FROM weather_observation
