-- UTC calendar fields of every observation.
SELECT id, observed_at, CAST(timezone('UTC', observed_at) AS DATE) AS observed_date, strftime(timezone('UTC', observed_at), '%Y-%m-%d') AS observation_date,
       CAST(year(timezone('UTC', observed_at)) AS INTEGER) AS year, monthname(timezone('UTC', observed_at)) AS month_name,
       strftime(timezone('UTC', observed_at), '%Y-%m') AS year_month, strftime(timezone('UTC', observed_at), '%m-%d') AS month_day
FROM weather_observation
