-- Daily means of the rows loaded before 2026-01-10 and of all rows, where they differ.
WITH loads AS (
    SELECT state, location_id, observed_at, temperature, feels_like, humidity, pressure, wind_speed,
        row_number() OVER (PARTITION BY state, location_id, observed_at ORDER BY created_at DESC, id) AS place
    FROM weather_observation, (VALUES ('before'), ('after')) AS states (state)
    WHERE observed_at IS NOT NULL AND (state = 'after' OR created_at < TIMESTAMP '2026-01-10 00:00:00')
), readings AS (
    UNPIVOT (SELECT * EXCLUDE place FROM loads WHERE place = 1)
    ON temperature, feels_like, humidity, pressure, wind_speed INTO NAME measure VALUE reading
), sums AS (
    -- Hundredths as whole numbers: twice the sum over twice the count, halves away from zero.
    SELECT state, location_id, CAST(observed_at AS DATE) AS observed_date, measure,
        CAST(sum(reading) * 1000000 AS HUGEINT) AS total, CAST(count(*) AS HUGEINT) * 10000 AS n
    FROM readings GROUP BY ALL
), means AS (
    SELECT * EXCLUDE (total, n), CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 AS mean FROM sums
), sides AS (
    SELECT location_id, observed_date, measure, max(mean) FILTER (state = 'before') AS mean_before, max(mean) FILTER (state = 'after') AS mean_after
    FROM means GROUP BY ALL
)
SELECT location_id, observed_date, measure, city, weather_location.state, CAST(mean_before AS DECIMAL(12, 6)) AS mean_before,
    CAST(mean_after AS DECIMAL(12, 6)) AS mean_after, CAST(mean_after - mean_before AS DECIMAL(12, 6)) AS change
FROM sides LEFT JOIN weather_location ON location_id = weather_location.id
WHERE mean_before IS DISTINCT FROM mean_after
