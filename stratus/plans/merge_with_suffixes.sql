-- Location-first join keeping all 19 columns, clashing names suffixed.
SELECT l.id AS id_loc, l.city, l.state, l.country, l.latitude, l.longitude, l.created_at AS created_at_loc,
       o.id AS id_wea, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity, o.pressure,
       o.wind_speed, o.weather_description, o.weather_code, o.raw_json, o.created_at AS created_at_wea
FROM weather_location l JOIN weather_observation o ON l.id = o.location_id
