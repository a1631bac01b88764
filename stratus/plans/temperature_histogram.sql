-- Per-city temperature histogram for WA in shared bins of width 8, zero counts included.
WITH v AS (
  SELECT l.city, o.temperature AS t FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
  WHERE l.state = 'WA' AND o.temperature IS NOT NULL
), b AS (
  SELECT min(t) AS lo, max(t) AS hi, greatest(1, CAST(ceil((max(t) - min(t)) / 8) AS INTEGER)) AS nb FROM v
), binned AS (
  SELECT v.city, least(CAST(floor((v.t - b.lo) / 8) AS INTEGER), b.nb - 1) AS bin FROM v, b
), counts AS (
  SELECT city, bin, count(*) AS c FROM binned GROUP BY city, bin
), grid AS (
  SELECT c.city, CAST(g.bin AS INTEGER) AS bin FROM (SELECT DISTINCT city FROM v) c, b, range(0, b.nb) AS g(bin)
)
SELECT grid.city, grid.bin, CAST(b.lo + grid.bin * 8 AS DOUBLE) AS bin_start,
       CAST(b.lo + (grid.bin + 1) * 8 AS DOUBLE) AS bin_end, CAST(coalesce(counts.c, 0) AS BIGINT) AS count
FROM grid CROSS JOIN b LEFT JOIN counts ON counts.city = grid.city AND counts.bin = grid.bin
