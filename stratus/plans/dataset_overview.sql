-- Distinct city names, first and last hour, rows and columns of the joined data.
SELECT count(DISTINCT l.city) AS distinct_cities, min(o.observed_at) AS first_observed_at,
       max(o.observed_at) AS last_observed_at, count(*) AS row_count, CAST(19 AS BIGINT) AS column_count
FROM weather_location l JOIN weather_observation o ON l.id = o.location_id
