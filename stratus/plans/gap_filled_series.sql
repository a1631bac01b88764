-- Hourly measures with gaps of at most six hours between known values filled along a straight line.
-- All arithmetic is in whole millionths and microseconds; halves round away from zero.
WITH o AS (
  SELECT location_id, epoch_us(observed_at) AS t, temperature, feels_like, humidity, pressure, wind_speed
  FROM weather_observation WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY created_at DESC, id) = 1
), spans AS (
  SELECT location_id, (min(t) // 3600000000) * 3600000000 AS first, max(t) AS last FROM o GROUP BY location_id
), times AS (
  SELECT location_id, unnest(range(first, last + 1, 3600000000)) AS t FROM spans
  UNION SELECT location_id, t FROM o
), cells AS (
  SELECT times.location_id, times.t, o.t IS NOT NULL AS stored, m.name, CAST(m.value * 1000000 AS HUGEINT) AS v
  FROM times LEFT JOIN o ON o.location_id = times.location_id AND o.t = times.t,
  LATERAL (VALUES ('temperature', o.temperature), ('feels_like', o.feels_like), ('humidity', o.humidity),
                  ('pressure', o.pressure), ('wind_speed', o.wind_speed)) m(name, value)
), sides AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER before AS v0, last_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER before AS t0,
    first_value(v IGNORE NULLS) OVER after AS v1, first_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER after AS t1
  FROM cells
  WINDOW before AS (PARTITION BY location_id, name ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY location_id, name ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), lines AS (
  SELECT *, v0 * (t1 - t) + v1 * (t - t0) AS weighted, t1 - t0 AS span, v IS NULL AND t1 - t0 <= 21600000000 AS filled FROM sides
), done AS (
  SELECT location_id, t, stored, name, coalesce(filled, false) AS filled,
    CAST(CASE WHEN filled THEN sign(weighted) * ((abs(weighted) * 2 + span) // (span * 2)) ELSE v END AS DECIMAL(18, 0)) * 0.000001 AS value
  FROM lines
)
SELECT location_id, make_timestamp(t) AS observed_at,
       max(value) FILTER (name = 'temperature') AS temperature,
       max(value) FILTER (name = 'feels_like') AS feels_like,
       max(value) FILTER (name = 'humidity') AS humidity,
       max(value) FILTER (name = 'pressure') AS pressure,
       max(value) FILTER (name = 'wind_speed') AS wind_speed,
       CAST(count(*) FILTER (filled) AS INTEGER) AS filled_count
FROM done GROUP BY location_id, t, stored HAVING stored OR count(*) FILTER (filled) > 0
