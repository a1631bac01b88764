-- Summary statistics of every numeric column of the wide view.
WITH f AS (
  SELECT o.id AS weather_observation_id, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity,
       o.pressure, o.wind_speed, o.weather_description, o.weather_code, o.raw_json,
       o.created_at AS weather_observation_created_at, l.city, l.state, l.country, l.latitude, l.longitude,
       l.created_at AS location_created_at
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
)
SELECT 'temperature' AS column_name, count(temperature) AS count, CAST(sum(temperature) AS DOUBLE) / count(temperature) AS mean, stddev_samp(CAST(temperature AS DOUBLE)) AS std,
       CAST(min(temperature) AS DOUBLE) AS min,
       quantile_cont(CAST(temperature AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(temperature AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(temperature AS DOUBLE), 0.75) AS p75, CAST(max(temperature) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'feels_like' AS column_name, count(feels_like) AS count, CAST(sum(feels_like) AS DOUBLE) / count(feels_like) AS mean, stddev_samp(CAST(feels_like AS DOUBLE)) AS std,
       CAST(min(feels_like) AS DOUBLE) AS min,
       quantile_cont(CAST(feels_like AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(feels_like AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(feels_like AS DOUBLE), 0.75) AS p75, CAST(max(feels_like) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'humidity' AS column_name, count(humidity) AS count, CAST(sum(humidity) AS DOUBLE) / count(humidity) AS mean, stddev_samp(CAST(humidity AS DOUBLE)) AS std,
       CAST(min(humidity) AS DOUBLE) AS min,
       quantile_cont(CAST(humidity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(humidity AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(humidity AS DOUBLE), 0.75) AS p75, CAST(max(humidity) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'pressure' AS column_name, count(pressure) AS count, CAST(sum(pressure) AS DOUBLE) / count(pressure) AS mean, stddev_samp(CAST(pressure AS DOUBLE)) AS std,
       CAST(min(pressure) AS DOUBLE) AS min,
       quantile_cont(CAST(pressure AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(pressure AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(pressure AS DOUBLE), 0.75) AS p75, CAST(max(pressure) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'wind_speed' AS column_name, count(wind_speed) AS count, CAST(sum(wind_speed) AS DOUBLE) / count(wind_speed) AS mean, stddev_samp(CAST(wind_speed AS DOUBLE)) AS std,
       CAST(min(wind_speed) AS DOUBLE) AS min,
       quantile_cont(CAST(wind_speed AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(wind_speed AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(wind_speed AS DOUBLE), 0.75) AS p75, CAST(max(wind_speed) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'weather_code' AS column_name, count(weather_code) AS count, CAST(sum(weather_code) AS DOUBLE) / count(weather_code) AS mean, stddev_samp(CAST(weather_code AS DOUBLE)) AS std,
       CAST(min(weather_code) AS DOUBLE) AS min,
       quantile_cont(CAST(weather_code AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(weather_code AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(weather_code AS DOUBLE), 0.75) AS p75, CAST(max(weather_code) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'latitude' AS column_name, count(latitude) AS count, CAST(sum(latitude) AS DOUBLE) / count(latitude) AS mean, stddev_samp(CAST(latitude AS DOUBLE)) AS std,
       CAST(min(latitude) AS DOUBLE) AS min,
       quantile_cont(CAST(latitude AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(latitude AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(latitude AS DOUBLE), 0.75) AS p75, CAST(max(latitude) AS DOUBLE) AS max
FROM f
UNION ALL
SELECT 'longitude' AS column_name, count(longitude) AS count, CAST(sum(longitude) AS DOUBLE) / count(longitude) AS mean, stddev_samp(CAST(longitude AS DOUBLE)) AS std,
       CAST(min(longitude) AS DOUBLE) AS min,
       quantile_cont(CAST(longitude AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(longitude AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(longitude AS DOUBLE), 0.75) AS p75, CAST(max(longitude) AS DOUBLE) AS max
FROM f
