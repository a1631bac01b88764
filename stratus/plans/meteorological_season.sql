-- Meteorological season of every observation by whole UTC months.
SELECT id, observed_at, CASE WHEN month(timezone('UTC', observed_at)) IN (12, 1, 2) THEN 'Winter' WHEN month(timezone('UTC', observed_at)) IN (3, 4, 5) THEN 'Spring'
            WHEN month(timezone('UTC', observed_at)) IN (6, 7, 8) THEN 'Summer' WHEN month(timezone('UTC', observed_at)) IN (9, 10, 11) THEN 'Fall' END AS season
FROM weather_observation
