-- Month name and meteorological season of every observation with display ordinals.
SELECT id, observed_at, monthname(timezone('UTC', observed_at)) AS month_name, CAST(month(timezone('UTC', observed_at)) AS INTEGER) AS month_order,
       CASE WHEN month(timezone('UTC', observed_at)) IN (12, 1, 2) THEN 'Winter' WHEN month(timezone('UTC', observed_at)) IN (3, 4, 5) THEN 'Spring'
            WHEN month(timezone('UTC', observed_at)) IN (6, 7, 8) THEN 'Summer' WHEN month(timezone('UTC', observed_at)) IN (9, 10, 11) THEN 'Fall' END AS season,
       CASE WHEN month(timezone('UTC', observed_at)) IN (9, 10, 11) THEN 1 WHEN month(timezone('UTC', observed_at)) IN (12, 1, 2) THEN 2
            WHEN month(timezone('UTC', observed_at)) IN (3, 4, 5) THEN 3 WHEN month(timezone('UTC', observed_at)) IN (6, 7, 8) THEN 4 END AS season_order
FROM weather_observation
