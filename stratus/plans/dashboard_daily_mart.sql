-- One row per stored location and UTC day, from hours that count once by their latest load.
-- Means are exact: sums in millionths, divided with halves rounded away from zero.
WITH h AS (
  SELECT *, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date,
    CASE WHEN weather_code = 0 THEN 'Clear'
         WHEN weather_code IN (1, 2, 3) THEN 'Partly cloudy'
         WHEN weather_code IN (45, 48) THEN 'Foggy'
         WHEN weather_code IN (51, 53, 55) THEN 'Drizzle'
         WHEN weather_code IN (56, 57) THEN 'Freezing Drizzle'
         WHEN weather_code IN (61, 63, 65) THEN 'Rain'
         WHEN weather_code IN (66, 67) THEN 'Freezing Rain'
         WHEN weather_code IN (71, 73, 75) THEN 'Snow'
         WHEN weather_code = 77 THEN 'Snow Grains'
         WHEN weather_code IN (80, 81, 82) THEN 'Rain Showers'
         WHEN weather_code IN (85, 86) THEN 'Snow Showers'
         WHEN weather_code = 95 THEN 'Thunderstorm' END AS condition
  FROM weather_observation WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY created_at DESC, id) = 1
), main AS (
  SELECT location_id, observed_date, condition
  FROM h WHERE condition IS NOT NULL GROUP BY location_id, observed_date, condition
  QUALIFY row_number() OVER (PARTITION BY location_id, observed_date ORDER BY count(*) DESC, condition) = 1
), s AS (
  SELECT location_id, observed_date, count(*) AS hour_count, min(temperature) AS t_min, max(temperature) AS t_max,
         CAST(sum(temperature) * 1000000 AS HUGEINT) AS t_sum, count(temperature) AS t_n,
         CAST(sum(feels_like) * 1000000 AS HUGEINT) AS f_sum, count(feels_like) AS f_n,
         CAST(sum(humidity) * 1000000 AS HUGEINT) AS h_sum, count(humidity) AS h_n,
         CAST(sum(pressure) * 1000000 AS HUGEINT) AS p_sum, count(pressure) AS p_n,
         CAST(sum(wind_speed) * 1000000 AS HUGEINT) AS w_sum, count(wind_speed) AS w_n
  FROM h GROUP BY ALL
)
SELECT s.location_id, s.observed_date, l.city, l.state, r.region,
       CASE WHEN strftime(s.observed_date, '%m-%d') >= '03-20' AND strftime(s.observed_date, '%m-%d') < '06-21' THEN 'spring'
            WHEN strftime(s.observed_date, '%m-%d') >= '06-21' AND strftime(s.observed_date, '%m-%d') < '09-22' THEN 'summer'
            WHEN strftime(s.observed_date, '%m-%d') >= '09-22' AND strftime(s.observed_date, '%m-%d') < '12-21' THEN 'fall'
            ELSE 'winter' END AS season,
       CASE WHEN t_n > 0 THEN sign(t_sum) * ((abs(t_sum) * 2 + t_n * 10000) // (t_n * 20000)) / 100.0 END::DOUBLE AS avg_temperature,
       CAST(t_min AS DOUBLE) AS min_temperature,
       CAST(t_max AS DOUBLE) AS max_temperature,
       CASE WHEN f_n > 0 THEN sign(f_sum) * ((abs(f_sum) * 2 + f_n * 10000) // (f_n * 20000)) / 100.0 END::DOUBLE AS avg_feels_like,
       CASE WHEN h_n > 0 THEN sign(h_sum) * ((abs(h_sum) * 2 + h_n * 10000) // (h_n * 20000)) / 100.0 END::DOUBLE AS avg_humidity,
       CASE WHEN p_n > 0 THEN sign(p_sum) * ((abs(p_sum) * 2 + p_n * 10000) // (p_n * 20000)) / 100.0 END::DOUBLE AS avg_pressure,
       CASE WHEN w_n > 0 THEN sign(w_sum) * ((abs(w_sum) * 2 + w_n * 10000) // (w_n * 20000)) / 100.0 END::DOUBLE AS avg_wind_speed,
       main.condition AS main_condition,
       s.hour_count
FROM s JOIN weather_location l ON l.id = s.location_id JOIN city_region r ON r.city = l.city
LEFT JOIN main ON main.location_id = s.location_id AND main.observed_date = s.observed_date
