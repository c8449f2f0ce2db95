-- The exported columns of the conformed collisions.
-- uses: conform_collisions
SELECT city, row_id, collision_date, accident_time, original_location, hood_name, longitude, latitude, visibility,
       impact_type, is_fatal
FROM conform_collisions
