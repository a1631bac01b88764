-- Per city name, the mean of rounded daily mean temperatures per astronomical season-year label.
WITH s AS (
  SELECT l.city, l.state, CAST(timezone('UTC', o.observed_at) AS DATE) AS observed_date,
         CAST(sum(o.temperature) * 1000000 AS HUGEINT) AS t_sum, count(o.temperature) AS t_n
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  GROUP BY 1, 2, 3
), daily AS (
  SELECT city, state, observed_date,
         CASE WHEN t_n > 0 THEN CAST(sign(t_sum) * ((abs(t_sum) * 2 + t_n * 10000) // (t_n * 20000)) AS DECIMAL(38, 0)) * 0.01 END AS avg_temperature
  FROM s
), usable AS (
  SELECT city, upper(substr(CASE WHEN observed_date IS NULL THEN 'unknown'
            WHEN strftime(observed_date, '%m-%d') >= '03-20' AND strftime(observed_date, '%m-%d') < '06-21' THEN 'spring'
            WHEN strftime(observed_date, '%m-%d') >= '06-21' AND strftime(observed_date, '%m-%d') < '09-22' THEN 'summer'
            WHEN strftime(observed_date, '%m-%d') >= '09-22' AND strftime(observed_date, '%m-%d') < '12-21' THEN 'fall'
            ELSE 'winter' END, 1, 1)) || substr(CASE WHEN observed_date IS NULL THEN 'unknown'
            WHEN strftime(observed_date, '%m-%d') >= '03-20' AND strftime(observed_date, '%m-%d') < '06-21' THEN 'spring'
            WHEN strftime(observed_date, '%m-%d') >= '06-21' AND strftime(observed_date, '%m-%d') < '09-22' THEN 'summer'
            WHEN strftime(observed_date, '%m-%d') >= '09-22' AND strftime(observed_date, '%m-%d') < '12-21' THEN 'fall'
            ELSE 'winter' END, 2) || ' ' || CAST(year(observed_date) AS VARCHAR) AS label,
         avg_temperature
  FROM daily WHERE observed_date IS NOT NULL AND avg_temperature IS NOT NULL
)
SELECT city,
       avg(avg_temperature) FILTER (WHERE label = 'Winter 2023')::DOUBLE AS winter_2023,
       avg(avg_temperature) FILTER (WHERE label = 'Spring 2023')::DOUBLE AS spring_2023,
       avg(avg_temperature) FILTER (WHERE label = 'Summer 2023')::DOUBLE AS summer_2023,
       avg(avg_temperature) FILTER (WHERE label = 'Fall 2023')::DOUBLE AS fall_2023,
       avg(avg_temperature) FILTER (WHERE label = 'Winter 2024')::DOUBLE AS winter_2024,
       avg(avg_temperature) FILTER (WHERE label = 'Spring 2024')::DOUBLE AS spring_2024,
       avg(avg_temperature) FILTER (WHERE label = 'Summer 2024')::DOUBLE AS summer_2024,
       avg(avg_temperature) FILTER (WHERE label = 'Fall 2024')::DOUBLE AS fall_2024,
       avg(avg_temperature) FILTER (WHERE label = 'Winter 2025')::DOUBLE AS winter_2025,
       avg(avg_temperature) FILTER (WHERE label = 'Spring 2025')::DOUBLE AS spring_2025,
       avg(avg_temperature) FILTER (WHERE label = 'Summer 2025')::DOUBLE AS summer_2025,
       avg(avg_temperature) FILTER (WHERE label = 'Fall 2025')::DOUBLE AS fall_2025
FROM usable GROUP BY city
