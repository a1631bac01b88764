-- The analysis frame: joined rows with calendar fields, Fahrenheit values, region and season.
SELECT o.id AS id_wea, o.location_id, l.city, l.state, o.observed_at, o.temperature, o.feels_like,
       strftime(timezone('UTC', o.observed_at), '%Y-%m-%d') AS observed_date,
       CAST(year(timezone('UTC', o.observed_at)) AS INTEGER) AS year,
       monthname(timezone('UTC', o.observed_at)) AS month,
       CAST(o.temperature * 1.8 + 32 AS DOUBLE) AS temperature_f,
       CAST(o.feels_like * 1.8 + 32 AS DOUBLE) AS feels_like_f,
       r.region,
       CASE WHEN month(timezone('UTC', o.observed_at)) IN (12, 1, 2) THEN 'Winter' WHEN month(timezone('UTC', o.observed_at)) IN (3, 4, 5) THEN 'Spring'
            WHEN month(timezone('UTC', o.observed_at)) IN (6, 7, 8) THEN 'Summer' WHEN month(timezone('UTC', o.observed_at)) IN (9, 10, 11) THEN 'Fall' END AS season
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id JOIN city_region r ON r.city = l.city
