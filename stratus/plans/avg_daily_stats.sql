-- Daily view: five exact means rounded half away from zero per city, state and UTC date.
WITH s AS (
  SELECT l.city, l.state, CAST(timezone('UTC', o.observed_at) AS DATE) AS observed_date,
         CAST(sum(o.temperature) * 1000000 AS HUGEINT) AS a_sum, count(o.temperature) AS a_n,
         CAST(sum(o.feels_like) * 1000000 AS HUGEINT) AS b_sum, count(o.feels_like) AS b_n,
         CAST(sum(o.humidity) * 1000000 AS HUGEINT) AS c_sum, count(o.humidity) AS c_n,
         CAST(sum(o.pressure) * 1000000 AS HUGEINT) AS d_sum, count(o.pressure) AS d_n,
         CAST(sum(o.wind_speed) * 1000000 AS HUGEINT) AS e_sum, count(o.wind_speed) AS e_n
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  GROUP BY 1, 2, 3
)
SELECT city, state, observed_date,
       CASE WHEN a_n > 0 THEN sign(a_sum) * ((abs(a_sum) * 2 + a_n * 10000) // (a_n * 20000)) / 100.0 END::DOUBLE AS avg_temperature,
       CASE WHEN b_n > 0 THEN sign(b_sum) * ((abs(b_sum) * 2 + b_n * 10000) // (b_n * 20000)) / 100.0 END::DOUBLE AS avg_feels_like,
       CASE WHEN c_n > 0 THEN sign(c_sum) * ((abs(c_sum) * 2 + c_n * 10000) // (c_n * 20000)) / 100.0 END::DOUBLE AS avg_humidity,
       CASE WHEN d_n > 0 THEN sign(d_sum) * ((abs(d_sum) * 2 + d_n * 10000) // (d_n * 20000)) / 100.0 END::DOUBLE AS avg_pressure,
       CASE WHEN e_n > 0 THEN sign(e_sum) * ((abs(e_sum) * 2 + e_n * 10000) // (e_n * 20000)) / 100.0 END::DOUBLE AS avg_wind_speed
FROM s
