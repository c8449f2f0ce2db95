-- The staged locations.
-- uses: first_collisions, nearest_neighbourhood
SELECT location_key, city, original_location, street_name_highway, intersection_1, intersection_2, longitude, latitude,
       if(city = 'Toronto', hood_name, n.neighbourhood) AS neighbourhood, is_intersection
FROM first_collisions
LEFT JOIN nearest_neighbourhood n USING (row_id)
