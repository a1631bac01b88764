-- Saved answers that cannot be loaded, with the first reason that applies.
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
), shaped AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'no_response'
              WHEN http_status <> 200 THEN 'http_error'
              WHEN j IS NULL THEN 'malformed_json'
              WHEN hourly_type IS DISTINCT FROM 'OBJECT' THEN 'missing_hourly'
              WHEN n_time IS NULL THEN 'missing_time'
              WHEN n_weather_code IS NULL THEN 'missing_weather_code'
              WHEN len(list_distinct(list_filter([n_time, n_temperature_2m, n_apparent_temperature, n_relative_humidity_2m, n_surface_pressure, n_wind_speed_10m, n_weather_code], lambda x: x IS NOT NULL))) > 1 THEN 'ragged_arrays'
         END AS shape_reason
  FROM s
)
SELECT response_id, request_id, location_id,
       coalesce(shape_reason,
                CASE WHEN location_id NOT IN (SELECT id FROM weather_location) THEN 'unknown_location' END) AS reason
FROM shaped
WHERE coalesce(shape_reason,
               CASE WHEN location_id NOT IN (SELECT id FROM weather_location) THEN 'unknown_location' END) IS NOT NULL
