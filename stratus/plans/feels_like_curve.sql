-- Mean feels-like per city name and temperature value with a 95% interval.
WITH g AS (
  SELECT l.city, CAST(o.temperature AS DOUBLE) AS temperature, count(*) AS n,
         CAST(sum(o.feels_like) AS DOUBLE) / count(*) AS mean_feels_like,
         stddev_samp(CAST(o.feels_like AS DOUBLE)) AS sd
  FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE o.temperature IS NOT NULL AND o.feels_like IS NOT NULL
  GROUP BY l.city, o.temperature
)
SELECT city, temperature, n, mean_feels_like,
       CASE WHEN n > 1 THEN mean_feels_like - 1.96 * sd / sqrt(n) END AS ci_low,
       CASE WHEN n > 1 THEN mean_feels_like + 1.96 * sd / sqrt(n) END AS ci_high
FROM g
