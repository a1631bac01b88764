-- Longest runs of hours with one condition, found by the start of each run.
WITH latest AS (
    SELECT * FROM weather_observation WHERE observed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY created_at DESC, id) = 1
), known AS (
    SELECT *, CASE WHEN weather_code = 0 THEN 'Clear' WHEN weather_code IN (1, 2, 3) THEN 'Partly cloudy' WHEN weather_code IN (45, 48) THEN 'Foggy'
        WHEN weather_code IN (51, 53, 55) THEN 'Drizzle' WHEN weather_code IN (56, 57) THEN 'Freezing Drizzle' WHEN weather_code IN (61, 63, 65) THEN 'Rain'
        WHEN weather_code IN (66, 67) THEN 'Freezing Rain' WHEN weather_code IN (71, 73, 75) THEN 'Snow' WHEN weather_code = 77 THEN 'Snow Grains'
        WHEN weather_code IN (80, 81, 82) THEN 'Rain Showers' WHEN weather_code IN (85, 86) THEN 'Snow Showers' WHEN weather_code = 95 THEN 'Thunderstorm' END AS condition
    FROM latest
), marked AS (
    SELECT *, coalesce(lag(condition) OVER w = condition AND lag(observed_at) OVER w = observed_at - INTERVAL 1 HOUR, false) AS goes_on
    FROM known WINDOW w AS (PARTITION BY location_id ORDER BY observed_at)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY location_id ORDER BY observed_at) AS run FROM marked
)
SELECT location_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, any_value(city) AS city, any_value(state) AS state, min(condition) AS condition,
    count(*) AS hours, min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(wind_speed) AS max_wind_speed
FROM numbered LEFT JOIN weather_location ON location_id = weather_location.id
WHERE condition IS NOT NULL
GROUP BY location_id, run
