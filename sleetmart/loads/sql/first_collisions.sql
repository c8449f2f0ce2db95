-- The first collision at each location, with the location's key.
-- uses: conform_collisions
SELECT row_number() OVER (ORDER BY city DESC, row_id) - 1 AS location_key, *
FROM (SELECT * FROM conform_collisions QUALIFY row_id = min(row_id) OVER (PARTITION BY city, original_location))
