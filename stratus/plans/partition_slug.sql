-- The export slice name of every stored location.
SELECT id AS location_id, city, state, concat_ws('_', replace(lower(city), ' ', '_'), lower(state)) AS slug
FROM weather_location
