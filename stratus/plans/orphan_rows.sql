-- Observations and forecasts whose location is not stored.
SELECT 'weather_observation' AS table_name, o.id, o.location_id
FROM weather_observation o WHERE NOT EXISTS (SELECT 1 FROM weather_location l WHERE l.id = o.location_id)
UNION ALL
SELECT 'daily_forecasts', f.id, f.location_id
FROM daily_forecasts f WHERE NOT EXISTS (SELECT 1 FROM weather_location l WHERE l.id = f.location_id)
