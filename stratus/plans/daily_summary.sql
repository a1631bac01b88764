-- Daily weather summary per city name and UTC day.
-- Means are exact: the decimal sum is taken in millionths as an integer and
-- divided by the count with halves rounded away from zero.
WITH j AS (
  SELECT l.city,
         CAST(CAST(timezone('UTC', o.observed_at) AS DATE) AS VARCHAR) AS observation_date,
         o.temperature, o.humidity, o.wind_speed
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
), s AS (
  SELECT city, observation_date,
         CAST(sum(temperature) * 1000000 AS HUGEINT) AS t_sum, count(temperature) AS t_n,
         CAST(sum(humidity) * 1000000 AS HUGEINT) AS h_sum, count(humidity) AS h_n,
         CAST(sum(wind_speed) * 1000000 AS HUGEINT) AS w_sum, count(wind_speed) AS w_n,
         min(temperature) AS t_min, max(temperature) AS t_max,
         count(*) AS observation_count
  FROM j GROUP BY city, observation_date
)
SELECT city, observation_date,
       CASE WHEN t_n > 0 THEN sign(t_sum) * ((abs(t_sum) * 2 + t_n * 10000) // (t_n * 20000)) / 100.0 END::DOUBLE AS avg_temperature,
       CAST(t_min AS DOUBLE) AS min_temperature,
       CAST(t_max AS DOUBLE) AS max_temperature,
       CASE WHEN h_n > 0 THEN sign(h_sum) * ((abs(h_sum) * 2 + h_n * 10000) // (h_n * 20000)) / 100.0 END::DOUBLE AS avg_humidity,
       CASE WHEN w_n > 0 THEN sign(w_sum) * ((abs(w_sum) * 2 + w_n * 10000) // (w_n * 20000)) / 100.0 END::DOUBLE AS avg_wind_speed,
       observation_count
FROM s
ORDER BY city, observation_date NULLS LAST
