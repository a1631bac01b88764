-- Per city name, the mean of rounded daily mean temperatures for each month of 2023-2025.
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
  SELECT city, strftime(observed_date, '%Y-%m') AS ym, avg_temperature
  FROM daily WHERE observed_date IS NOT NULL AND avg_temperature IS NOT NULL
)
SELECT city,
       avg(avg_temperature) FILTER (WHERE ym = '2023-01')::DOUBLE AS ym_2023_01,
       avg(avg_temperature) FILTER (WHERE ym = '2023-02')::DOUBLE AS ym_2023_02,
       avg(avg_temperature) FILTER (WHERE ym = '2023-03')::DOUBLE AS ym_2023_03,
       avg(avg_temperature) FILTER (WHERE ym = '2023-04')::DOUBLE AS ym_2023_04,
       avg(avg_temperature) FILTER (WHERE ym = '2023-05')::DOUBLE AS ym_2023_05,
       avg(avg_temperature) FILTER (WHERE ym = '2023-06')::DOUBLE AS ym_2023_06,
       avg(avg_temperature) FILTER (WHERE ym = '2023-07')::DOUBLE AS ym_2023_07,
       avg(avg_temperature) FILTER (WHERE ym = '2023-08')::DOUBLE AS ym_2023_08,
       avg(avg_temperature) FILTER (WHERE ym = '2023-09')::DOUBLE AS ym_2023_09,
       avg(avg_temperature) FILTER (WHERE ym = '2023-10')::DOUBLE AS ym_2023_10,
       avg(avg_temperature) FILTER (WHERE ym = '2023-11')::DOUBLE AS ym_2023_11,
       avg(avg_temperature) FILTER (WHERE ym = '2023-12')::DOUBLE AS ym_2023_12,
       avg(avg_temperature) FILTER (WHERE ym = '2024-01')::DOUBLE AS ym_2024_01,
       avg(avg_temperature) FILTER (WHERE ym = '2024-02')::DOUBLE AS ym_2024_02,
       avg(avg_temperature) FILTER (WHERE ym = '2024-03')::DOUBLE AS ym_2024_03,
       avg(avg_temperature) FILTER (WHERE ym = '2024-04')::DOUBLE AS ym_2024_04,
       avg(avg_temperature) FILTER (WHERE ym = '2024-05')::DOUBLE AS ym_2024_05,
       avg(avg_temperature) FILTER (WHERE ym = '2024-06')::DOUBLE AS ym_2024_06,
       avg(avg_temperature) FILTER (WHERE ym = '2024-07')::DOUBLE AS ym_2024_07,
       avg(avg_temperature) FILTER (WHERE ym = '2024-08')::DOUBLE AS ym_2024_08,
       avg(avg_temperature) FILTER (WHERE ym = '2024-09')::DOUBLE AS ym_2024_09,
       avg(avg_temperature) FILTER (WHERE ym = '2024-10')::DOUBLE AS ym_2024_10,
       avg(avg_temperature) FILTER (WHERE ym = '2024-11')::DOUBLE AS ym_2024_11,
       avg(avg_temperature) FILTER (WHERE ym = '2024-12')::DOUBLE AS ym_2024_12,
       avg(avg_temperature) FILTER (WHERE ym = '2025-01')::DOUBLE AS ym_2025_01,
       avg(avg_temperature) FILTER (WHERE ym = '2025-02')::DOUBLE AS ym_2025_02,
       avg(avg_temperature) FILTER (WHERE ym = '2025-03')::DOUBLE AS ym_2025_03,
       avg(avg_temperature) FILTER (WHERE ym = '2025-04')::DOUBLE AS ym_2025_04,
       avg(avg_temperature) FILTER (WHERE ym = '2025-05')::DOUBLE AS ym_2025_05,
       avg(avg_temperature) FILTER (WHERE ym = '2025-06')::DOUBLE AS ym_2025_06,
       avg(avg_temperature) FILTER (WHERE ym = '2025-07')::DOUBLE AS ym_2025_07,
       avg(avg_temperature) FILTER (WHERE ym = '2025-08')::DOUBLE AS ym_2025_08,
       avg(avg_temperature) FILTER (WHERE ym = '2025-09')::DOUBLE AS ym_2025_09,
       avg(avg_temperature) FILTER (WHERE ym = '2025-10')::DOUBLE AS ym_2025_10,
       avg(avg_temperature) FILTER (WHERE ym = '2025-11')::DOUBLE AS ym_2025_11,
       avg(avg_temperature) FILTER (WHERE ym = '2025-12')::DOUBLE AS ym_2025_12
FROM usable GROUP BY city
