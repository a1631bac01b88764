-- Summary statistics of the WA rows' hourly temperature.
SELECT count(o.temperature) AS count, CAST(sum(o.temperature) AS DOUBLE) / count(o.temperature) AS mean, stddev_samp(CAST(o.temperature AS DOUBLE)) AS std,
       CAST(min(o.temperature) AS DOUBLE) AS min,
       quantile_cont(CAST(o.temperature AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(o.temperature AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(o.temperature AS DOUBLE), 0.75) AS p75, CAST(max(o.temperature) AS DOUBLE) AS max
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
WHERE l.state = 'WA'
