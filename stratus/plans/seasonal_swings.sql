-- Season means per city and the change from each season to the next, rounded half to even.
WITH j AS (
  SELECT l.city, o.observed_at, o.temperature, month(timezone('UTC', o.observed_at)) AS m,
         o.temperature * 1.8 + 32 AS tf
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.observed_at IS NOT NULL AND o.temperature IS NOT NULL
), g AS (
  SELECT city,
       sum(tf) FILTER (WHERE m IN (9, 10, 11)) AS s_Fall, count(tf) FILTER (WHERE m IN (9, 10, 11)) AS n_Fall,
       sum(tf) FILTER (WHERE m IN (12, 1, 2)) AS s_Winter, count(tf) FILTER (WHERE m IN (12, 1, 2)) AS n_Winter,
       sum(tf) FILTER (WHERE m IN (3, 4, 5)) AS s_Spring, count(tf) FILTER (WHERE m IN (3, 4, 5)) AS n_Spring,
       sum(tf) FILTER (WHERE m IN (6, 7, 8)) AS s_Summer, count(tf) FILTER (WHERE m IN (6, 7, 8)) AS n_Summer
  FROM j GROUP BY city
), m AS (
  SELECT city,
         CAST(s_Fall AS DECIMAL(38, 7)) / n_Fall AS f, CAST(s_Winter AS DECIMAL(38, 7)) / n_Winter AS w,
         CAST(s_Spring AS DECIMAL(38, 7)) / n_Spring AS sp, CAST(s_Summer AS DECIMAL(38, 7)) / n_Summer AS su
  FROM g
)
SELECT city,
       round_even(f, 2)::DOUBLE AS "Fall", round_even(w, 2)::DOUBLE AS "Winter",
       round_even(sp, 2)::DOUBLE AS "Spring", round_even(su, 2)::DOUBLE AS "Summer",
       round_even(w - f, 2)::DOUBLE AS fall_to_winter, round_even(sp - w, 2)::DOUBLE AS winter_to_spring,
       round_even(su - sp, 2)::DOUBLE AS spring_to_summer, round_even(f - su, 2)::DOUBLE AS summer_to_fall
FROM m
