-- Every observation with NULL descriptions of code 95 filled with 'Thunderstorm'.
SELECT id, location_id, observed_at, temperature, feels_like, humidity, pressure, wind_speed,
       CASE WHEN weather_description IS NULL AND weather_code = 95 THEN 'Thunderstorm' ELSE weather_description END
         AS weather_description,
       weather_code, raw_json, created_at
FROM weather_observation
