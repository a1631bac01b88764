-- Missing values per column of the location-first joined frame, in frame order.
WITH m AS (
  SELECT l.id AS id_loc, l.city, l.state, l.country, l.latitude, l.longitude, l.created_at AS created_at_loc,
         o.id AS id_wea, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity, o.pressure,
         o.wind_speed, o.weather_description, o.weather_code, o.raw_json, o.created_at AS created_at_wea
  FROM weather_location l JOIN weather_observation o ON l.id = o.location_id
), a AS (
  SELECT count(*) FILTER (WHERE id_loc IS NULL) AS n0,
         count(*) FILTER (WHERE city IS NULL) AS n1,
         count(*) FILTER (WHERE state IS NULL) AS n2,
         count(*) FILTER (WHERE country IS NULL) AS n3,
         count(*) FILTER (WHERE latitude IS NULL) AS n4,
         count(*) FILTER (WHERE longitude IS NULL) AS n5,
         count(*) FILTER (WHERE created_at_loc IS NULL) AS n6,
         count(*) FILTER (WHERE id_wea IS NULL) AS n7,
         count(*) FILTER (WHERE location_id IS NULL) AS n8,
         count(*) FILTER (WHERE observed_at IS NULL) AS n9,
         count(*) FILTER (WHERE temperature IS NULL) AS n10,
         count(*) FILTER (WHERE feels_like IS NULL) AS n11,
         count(*) FILTER (WHERE humidity IS NULL) AS n12,
         count(*) FILTER (WHERE pressure IS NULL) AS n13,
         count(*) FILTER (WHERE wind_speed IS NULL) AS n14,
         count(*) FILTER (WHERE weather_description IS NULL) AS n15,
         count(*) FILTER (WHERE weather_code IS NULL) AS n16,
         count(*) FILTER (WHERE raw_json IS NULL) AS n17,
         count(*) FILTER (WHERE created_at_wea IS NULL) AS n18
  FROM m
)
SELECT v.column_name, CAST(v.position AS INTEGER) AS position, CAST(v.null_count AS BIGINT) AS null_count
FROM a, LATERAL (VALUES
  ('id_loc', 1, n0),
  ('city', 2, n1),
  ('state', 3, n2),
  ('country', 4, n3),
  ('latitude', 5, n4),
  ('longitude', 6, n5),
  ('created_at_loc', 7, n6),
  ('id_wea', 8, n7),
  ('location_id', 9, n8),
  ('observed_at', 10, n9),
  ('temperature', 11, n10),
  ('feels_like', 12, n11),
  ('humidity', 13, n12),
  ('pressure', 14, n13),
  ('wind_speed', 15, n14),
  ('weather_description', 16, n15),
  ('weather_code', 17, n16),
  ('raw_json', 18, n17),
  ('created_at_wea', 19, n18)
) AS v(column_name, position, null_count)
