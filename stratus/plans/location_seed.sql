-- The seed list of locations to upsert, in input order.
SELECT seed_order, city, state, country, latitude, longitude FROM location_seed ORDER BY seed_order
