-- The stored observation table, whole.
SELECT * FROM weather_observation
