-- Non-NULL rows per column of the wide view and whether the column is kept.
WITH f AS (
  SELECT o.id AS weather_observation_id, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity,
       o.pressure, o.wind_speed, o.weather_description, o.weather_code, o.raw_json,
       o.created_at AS weather_observation_created_at, l.city, l.state, l.country, l.latitude, l.longitude,
       l.created_at AS location_created_at
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
), a AS (
  SELECT count(weather_observation_id) AS n0,
         count(location_id) AS n1,
         count(observed_at) AS n2,
         count(temperature) AS n3,
         count(feels_like) AS n4,
         count(humidity) AS n5,
         count(pressure) AS n6,
         count(wind_speed) AS n7,
         count(weather_description) AS n8,
         count(weather_code) AS n9,
         count(raw_json) AS n10,
         count(weather_observation_created_at) AS n11,
         count(city) AS n12,
         count(state) AS n13,
         count(country) AS n14,
         count(latitude) AS n15,
         count(longitude) AS n16,
         count(location_created_at) AS n17
  FROM f
)
SELECT v.column_name, CAST(v.non_null_rows AS BIGINT) AS non_null_rows, v.non_null_rows > 0 AS kept
FROM a, LATERAL (VALUES
  ('weather_observation_id', n0),
  ('location_id', n1),
  ('observed_at', n2),
  ('temperature', n3),
  ('feels_like', n4),
  ('humidity', n5),
  ('pressure', n6),
  ('wind_speed', n7),
  ('weather_description', n8),
  ('weather_code', n9),
  ('raw_json', n10),
  ('weather_observation_created_at', n11),
  ('city', n12),
  ('state', n13),
  ('country', n14),
  ('latitude', n15),
  ('longitude', n16),
  ('location_created_at', n17)
) AS v(column_name, non_null_rows)
