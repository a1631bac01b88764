-- Wide view: each observation with its location's attributes.
SELECT o.id AS weather_observation_id, o.location_id, o.observed_at, o.temperature, o.feels_like, o.humidity,
       o.pressure, o.wind_speed, o.weather_description, o.weather_code, o.raw_json,
       o.created_at AS weather_observation_created_at, l.city, l.state, l.country, l.latitude, l.longitude,
       l.created_at AS location_created_at
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
