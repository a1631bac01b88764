-- Per city name: exact means rounded half away from zero, and temperature extremes.
WITH s AS (
  SELECT l.city,
         CAST(sum(o.temperature) * 1000000 AS HUGEINT) AS t_sum, count(o.temperature) AS t_n,
         CAST(sum(o.humidity) * 1000000 AS HUGEINT) AS h_sum, count(o.humidity) AS h_n,
         CAST(sum(o.wind_speed) * 1000000 AS HUGEINT) AS w_sum, count(o.wind_speed) AS w_n,
         max(o.temperature) AS t_max, min(o.temperature) AS t_min
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  GROUP BY l.city
)
SELECT city,
       CASE WHEN t_n > 0 THEN sign(t_sum) * ((abs(t_sum) * 2 + t_n * 10000) // (t_n * 20000)) / 100.0 END::DOUBLE AS avg_temperature,
       CASE WHEN h_n > 0 THEN sign(h_sum) * ((abs(h_sum) * 2 + h_n * 10000) // (h_n * 20000)) / 100.0 END::DOUBLE AS avg_humidity,
       CASE WHEN w_n > 0 THEN sign(w_sum) * ((abs(w_sum) * 2 + w_n * 10000) // (w_n * 20000)) / 100.0 END::DOUBLE AS avg_wind_speed,
       CAST(t_max AS DOUBLE) AS max_temperature,
       CAST(t_min AS DOUBLE) AS min_temperature
FROM s
