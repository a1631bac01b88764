-- NULL count of each required column of the location, observation and forecast tables.
SELECT 'weather_location' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM weather_location
UNION ALL SELECT 'weather_location', 'city', count(*) FILTER (WHERE city IS NULL) FROM weather_location
UNION ALL SELECT 'weather_location', 'country', count(*) FILTER (WHERE country IS NULL) FROM weather_location
UNION ALL SELECT 'weather_location', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM weather_location
UNION ALL SELECT 'weather_location', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM weather_location
UNION ALL SELECT 'weather_observation', 'id', count(*) FILTER (WHERE id IS NULL) FROM weather_observation
UNION ALL SELECT 'weather_observation', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM weather_observation
UNION ALL SELECT 'weather_observation', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM weather_observation
UNION ALL SELECT 'daily_forecasts', 'id', count(*) FILTER (WHERE id IS NULL) FROM daily_forecasts
UNION ALL SELECT 'daily_forecasts', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM daily_forecasts
UNION ALL SELECT 'daily_forecasts', 'forecast_date', count(*) FILTER (WHERE forecast_date IS NULL) FROM daily_forecasts
