-- Per-city Gaussian kernel density of WA temperatures on a shared 200-point grid.
WITH v AS (
  SELECT l.city, CAST(o.temperature AS DOUBLE) AS t FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE l.state = 'WA' AND o.temperature IS NOT NULL
), b AS (
  SELECT min(t) AS lo, max(t) AS hi FROM v
), c AS (
  SELECT city, count(*) AS n, stddev_samp(t) AS s FROM v GROUP BY city
  HAVING count(*) >= 2 AND stddev_samp(t) > 0
), grid AS (
  SELECT c.city, c.n, c.s * pow(c.n, -0.2) AS h, g.point, b.lo + g.point * (b.hi - b.lo) / 199 AS x
  FROM c, b, range(0, 200) AS g(point)
)
SELECT grid.city, CAST(grid.point AS INTEGER) AS point, grid.x,
       sum(exp(-pow((grid.x - v.t) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((grid.x - v.t) / grid.h, 2) / 2)) / (grid.n * grid.h * sqrt(2 * pi())) * grid.n * 8 AS scaled_count
FROM grid JOIN v ON v.city = grid.city
GROUP BY grid.city, grid.point, grid.x, grid.n, grid.h
