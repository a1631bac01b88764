-- Region of each joined observation by exact city text.
SELECT o.id AS weather_observation_id, o.location_id, o.observed_at, l.city, l.state, r.region
FROM weather_observation o JOIN weather_location l ON o.location_id = l.id
JOIN city_region r ON r.city = l.city
