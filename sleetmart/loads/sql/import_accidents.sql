-- The staged accidents.
-- uses: conform_collisions, first_collisions
SELECT row_number() OVER (ORDER BY c.city DESC, c.row_id) - 1 AS accident_key, c.city, c.row_id, c.hour_key,
       l.location_key, c.accident_time, c.environment, c.road_surface, c.traffic_control, c.visibility,
       c.impact_type, c.is_fatal
FROM conform_collisions c
JOIN first_collisions l USING (city, original_location)
