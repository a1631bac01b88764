-- Name, position, type name and non-NULL count of every column of the joined frame.
WITH m AS (
  SELECT l.id AS id_loc, l.city, l.state, l.country, l.latitude, l.longitude, l.created_at AS created_at_loc,
         o.id AS id_wea, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity, o.pressure,
         o.wind_speed, o.weather_description, o.weather_code, o.raw_json, o.created_at AS created_at_wea
  FROM weather_location l JOIN weather_observation o ON l.id = o.location_id
), a AS (
  SELECT count(*) AS total, count(id_loc) AS n0,
         count(city) AS n1,
         count(state) AS n2,
         count(country) AS n3,
         count(latitude) AS n4,
         count(longitude) AS n5,
         count(created_at_loc) AS n6,
         count(id_wea) AS n7,
         count(location_id) AS n8,
         count(observed_at) AS n9,
         count(temperature) AS n10,
         count(feels_like) AS n11,
         count(humidity) AS n12,
         count(pressure) AS n13,
         count(wind_speed) AS n14,
         count(weather_description) AS n15,
         count(weather_code) AS n16,
         count(raw_json) AS n17,
         count(created_at_wea) AS n18
  FROM m
)
SELECT v.column_name, CAST(v.position AS INTEGER) AS position, v.data_type,
       CAST(v.non_null_count AS BIGINT) AS non_null_count, total AS total_rows
FROM a, LATERAL (VALUES
  ('id_loc', 1, 'string', n0),
  ('city', 2, 'string', n1),
  ('state', 3, 'string', n2),
  ('country', 4, 'string', n3),
  ('latitude', 5, 'decimal(9,6)', n4),
  ('longitude', 6, 'decimal(9,6)', n5),
  ('created_at_loc', 7, 'timestamp', n6),
  ('id_wea', 8, 'string', n7),
  ('location_id', 9, 'string', n8),
  ('observed_at', 10, 'timestamp', n9),
  ('temperature', 11, 'decimal(12,6)', n10),
  ('feels_like', 12, 'decimal(12,6)', n11),
  ('humidity', 13, 'decimal(12,6)', n12),
  ('pressure', 14, 'decimal(12,6)', n13),
  ('wind_speed', 15, 'decimal(12,6)', n14),
  ('weather_description', 16, 'string', n15),
  ('weather_code', 17, 'int', n16),
  ('raw_json', 18, 'string', n17),
  ('created_at_wea', 19, 'timestamp', n18)
) AS v(column_name, position, data_type, non_null_count)
