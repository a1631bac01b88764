-- Astronomical season of each city-day of the daily view.
WITH s AS (
  SELECT l.city, l.state, CAST(timezone('UTC', o.observed_at) AS DATE) AS observed_date,
         CAST(sum(o.temperature) * 1000000 AS HUGEINT) AS t_sum, count(o.temperature) AS t_n
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  GROUP BY 1, 2, 3
), daily AS (
  SELECT city, state, observed_date,
         CASE WHEN t_n > 0 THEN CAST(sign(t_sum) * ((abs(t_sum) * 2 + t_n * 10000) // (t_n * 20000)) AS DECIMAL(38, 0)) * 0.01 END AS avg_temperature
  FROM s
)
SELECT city, state, observed_date,
       CASE WHEN observed_date IS NULL THEN 'unknown'
            WHEN strftime(observed_date, '%m-%d') >= '03-20' AND strftime(observed_date, '%m-%d') < '06-21' THEN 'spring'
            WHEN strftime(observed_date, '%m-%d') >= '06-21' AND strftime(observed_date, '%m-%d') < '09-22' THEN 'summer'
            WHEN strftime(observed_date, '%m-%d') >= '09-22' AND strftime(observed_date, '%m-%d') < '12-21' THEN 'fall'
            ELSE 'winter' END AS season
FROM daily
