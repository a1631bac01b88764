-- Expected, present and missing hours and surplus rows per location and year 2023-2025.
WITH per_hour AS (
  SELECT location_id, observed_at, CAST(year(timezone('UTC', observed_at)) AS INTEGER) AS year, count(*) AS c
  FROM weather_observation WHERE observed_at IS NOT NULL
  GROUP BY location_id, observed_at
), per_year AS (
  SELECT location_id, year, count(*) AS present, sum(c) AS total FROM per_hour GROUP BY location_id, year
), plan AS (
  SELECT l.id AS location_id, y.year, l.city, l.state
  FROM weather_location l, (VALUES (2023), (2024), (2025)) AS y(year)
)
SELECT p.location_id, CAST(p.year AS INTEGER) AS year, p.city, p.state,
       CAST(CASE WHEN p.year % 4 = 0 THEN 8784 ELSE 8760 END AS BIGINT) AS expected_hours,
       CAST(coalesce(py.present, 0) AS BIGINT) AS present_hours,
       CAST(CASE WHEN p.year % 4 = 0 THEN 8784 ELSE 8760 END - coalesce(py.present, 0) AS BIGINT) AS missing_hours,
       CAST(coalesce(py.total, 0) - coalesce(py.present, 0) AS BIGINT) AS extra_rows
FROM plan p LEFT JOIN per_year py ON py.location_id = p.location_id AND py.year = p.year
