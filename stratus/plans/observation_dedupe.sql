-- One row per location-hour: the latest load, ties to the smallest id.
SELECT id, location_id, observed_at, temperature, feels_like, humidity, pressure, wind_speed,
       weather_description, weather_code, raw_json, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, observed_at ORDER BY created_at DESC, id) AS rn
  FROM weather_observation WHERE observed_at IS NOT NULL
) WHERE rn = 1
