-- One forecast per location and forecast date: the latest load, ties to the smallest id.
-- Rows with a NULL key part repeat nothing and are all kept.
SELECT id, location_id, forecast_date, temp_min, temp_max, precipitation_probability,
       weather_description, weather_code, raw_json, created_at
FROM (
  SELECT *,
         CASE WHEN location_id IS NULL OR forecast_date IS NULL THEN 1
              ELSE row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY created_at DESC, id) END AS rn
  FROM daily_forecasts
) WHERE rn = 1
