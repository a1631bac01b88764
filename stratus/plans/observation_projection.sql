-- The hours of every loadable saved answer in the staging-file layout.
WITH p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM api_response
), s AS (
  SELECT *, json_type(j, '$.hourly') AS hourly_type,
         CASE WHEN json_type(j, '$.hourly.time') = 'ARRAY' THEN json_array_length(j, '$.hourly.time') END AS n_time,
         CASE WHEN json_type(j, '$.hourly.temperature_2m') = 'ARRAY' THEN json_array_length(j, '$.hourly.temperature_2m') END AS n_temperature_2m,
         CASE WHEN json_type(j, '$.hourly.apparent_temperature') = 'ARRAY' THEN json_array_length(j, '$.hourly.apparent_temperature') END AS n_apparent_temperature,
         CASE WHEN json_type(j, '$.hourly.relative_humidity_2m') = 'ARRAY' THEN json_array_length(j, '$.hourly.relative_humidity_2m') END AS n_relative_humidity_2m,
         CASE WHEN json_type(j, '$.hourly.surface_pressure') = 'ARRAY' THEN json_array_length(j, '$.hourly.surface_pressure') END AS n_surface_pressure,
         CASE WHEN json_type(j, '$.hourly.wind_speed_10m') = 'ARRAY' THEN json_array_length(j, '$.hourly.wind_speed_10m') END AS n_wind_speed_10m,
         CASE WHEN json_type(j, '$.hourly.weather_code') = 'ARRAY' THEN json_array_length(j, '$.hourly.weather_code') END AS n_weather_code
  FROM p
), usable AS (
  SELECT response_id, location_id, json_transform(json_extract(j, '$.hourly'), '{"time": ["VARCHAR"], "temperature_2m": ["DECIMAL(12,6)"], "apparent_temperature": ["DECIMAL(12,6)"], "relative_humidity_2m": ["DECIMAL(12,6)"], "surface_pressure": ["DECIMAL(12,6)"], "wind_speed_10m": ["DECIMAL(12,6)"], "weather_code": ["INTEGER"]}') AS hr
  FROM s
  WHERE http_status = 200 AND j IS NOT NULL AND hourly_type = 'OBJECT' AND n_time IS NOT NULL
    AND n_weather_code IS NOT NULL
    AND len(list_distinct(list_filter([n_time, n_temperature_2m, n_apparent_temperature, n_relative_humidity_2m, n_surface_pressure, n_wind_speed_10m, n_weather_code], lambda x: x IS NOT NULL))) <= 1
    AND location_id IN (SELECT id FROM weather_location)
), hours AS (
  SELECT response_id, location_id, hr, UNNEST(range(1, len(hr.time) + 1)) AS k FROM usable
), typed AS (
  SELECT location_id, strptime(hr.time[k], '%Y-%m-%dT%H:%M') AS observed_at,
         hr.temperature_2m[k] AS temperature, hr.apparent_temperature[k] AS feels_like,
         hr.relative_humidity_2m[k] AS humidity, hr.surface_pressure[k] AS pressure,
         hr.wind_speed_10m[k] AS wind_speed, hr.weather_code[k] AS weather_code
  FROM hours
), keyed AS (
  SELECT *, md5('observation' || chr(31) || location_id || chr(31) || strftime(observed_at, '%Y-%m-%dT%H:%M:%S')) AS h
  FROM typed
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
         || substr('89ab89ab89ab89ab', CAST(('0x' || substr(h, 17, 1)) AS INTEGER) + 1, 1) || substr(h, 18, 3)
         || '-' || substr(h, 21, 12) AS id, location_id, observed_at, temperature, feels_like, humidity, pressure, wind_speed, weather_code,
  CASE weather_code
    WHEN 0 THEN 'Clear'
    WHEN 1 THEN 'Partly cloudy'
    WHEN 2 THEN 'Partly cloudy'
    WHEN 3 THEN 'Partly cloudy'
    WHEN 45 THEN 'Foggy'
    WHEN 48 THEN 'Foggy'
    WHEN 51 THEN 'Drizzle'
    WHEN 53 THEN 'Drizzle'
    WHEN 55 THEN 'Drizzle'
    WHEN 56 THEN 'Freezing Drizzle'
    WHEN 57 THEN 'Freezing Drizzle'
    WHEN 61 THEN 'Rain'
    WHEN 63 THEN 'Rain'
    WHEN 65 THEN 'Rain'
    WHEN 66 THEN 'Freezing Rain'
    WHEN 67 THEN 'Freezing Rain'
    WHEN 71 THEN 'Snow'
    WHEN 73 THEN 'Snow'
    WHEN 75 THEN 'Snow'
    WHEN 77 THEN 'Snow Grains'
    WHEN 80 THEN 'Rain Showers'
    WHEN 81 THEN 'Rain Showers'
    WHEN 82 THEN 'Rain Showers'
    WHEN 85 THEN 'Snow Showers'
    WHEN 86 THEN 'Snow Showers'
  END AS weather_description
FROM keyed
