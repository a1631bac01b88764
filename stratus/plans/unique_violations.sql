-- Repeated primary and natural keys of the location, observation and forecast tables.
SELECT 'weather_location' AS table_name, 'id' AS key_name, id AS key_value, count(*) AS row_count
FROM weather_location WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'weather_location', 'latitude,longitude', CAST(latitude AS VARCHAR) || '|' || CAST(longitude AS VARCHAR), count(*)
FROM weather_location WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude HAVING count(*) > 1
UNION ALL
SELECT 'weather_observation', 'id', id, count(*)
FROM weather_observation WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'weather_observation', 'location_id,observed_at', location_id || '|' || strftime(timezone('UTC', observed_at), '%Y-%m-%d %H:%M:%S'), count(*)
FROM weather_observation WHERE location_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY location_id, observed_at HAVING count(*) > 1
UNION ALL
SELECT 'daily_forecasts', 'id', id, count(*)
FROM daily_forecasts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'daily_forecasts', 'location_id,forecast_date', location_id || '|' || strftime(forecast_date, '%Y-%m-%d'), count(*)
FROM daily_forecasts WHERE location_id IS NOT NULL AND forecast_date IS NOT NULL
GROUP BY location_id, forecast_date HAVING count(*) > 1
