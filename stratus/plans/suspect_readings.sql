-- Readings beyond three quartile distances of their location and calendar month.
WITH latest AS (
    SELECT * FROM weather_observation WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY created_at DESC, id) = 1
), readings AS (
    UNPIVOT (SELECT location_id, observed_at, temperature, feels_like, humidity, pressure, wind_speed FROM latest)
    ON temperature, feels_like, humidity, pressure, wind_speed INTO NAME measure VALUE reading
), placed AS (
    SELECT *, month(observed_at) AS month, CAST(reading * 1000000 AS HUGEINT) AS millionths,
        row_number() OVER (PARTITION BY location_id, measure, month(observed_at) ORDER BY reading) - 1 AS place,
        count(*) OVER (PARTITION BY location_id, measure, month(observed_at)) AS n
    FROM readings
), quartiles AS (
    -- Four times each quartile: neighbours weighted by the quarters between them.
    SELECT location_id, measure, month, max(n) AS n,
        sum(CASE place WHEN (n - 1) // 4 THEN (4 - (n - 1) % 4) * millionths WHEN (n - 1) // 4 + 1 THEN ((n - 1) % 4) * millionths ELSE 0 END) AS q1,
        sum(CASE place WHEN 3 * (n - 1) // 4 THEN (4 - 3 * (n - 1) % 4) * millionths
            WHEN 3 * (n - 1) // 4 + 1 THEN (3 * (n - 1) % 4) * millionths ELSE 0 END) AS q3
    FROM placed GROUP BY ALL
)
SELECT location_id, observed_at, measure, reading AS value, CAST(4 * q1 - 3 * q3 AS DECIMAL(18, 0)) * 25 / 100000000 AS lower_limit,
    CAST(4 * q3 - 3 * q1 AS DECIMAL(18, 0)) * 25 / 100000000 AS upper_limit, quartiles.n AS group_count
FROM placed JOIN quartiles USING (location_id, measure, month)
WHERE 4 * millionths < 4 * q1 - 3 * q3 OR 4 * millionths > 4 * q3 - 3 * q1
