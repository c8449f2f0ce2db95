-- Both cities' cleaned reports in one schema.
-- uses: clean_ottawa_collisions, clean_toronto_collisions, split_locations
SELECT 'Ottawa' AS city, row_id, hour_key, collision_date, location_text AS original_location, street_name_highway,
       intersection_1, intersection_2, longitude, latitude, NULL::VARCHAR AS hood_name, accident_time, environment,
       surface_condition AS road_surface, traffic_control, light AS visibility, impact_type,
       collision_classification IS NOT DISTINCT FROM 'Fatal injury' AS is_fatal, is_intersection
FROM clean_ottawa_collisions
JOIN split_locations USING (location_text)
WHERE shape IS NOT NULL
UNION ALL
SELECT 'Toronto', row_id, hour_key, collision_date, street1,
       nullif(regexp_replace(street1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
       nullif(regexp_replace(street1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
       nullif(regexp_replace(street2, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
       longitude, latitude, hood_name,
       CASE WHEN collision_time BETWEEN 0 AND 2359 AND collision_time % 100 < 60
            THEN printf('%02d:%02d:00', (collision_time // 100 + 24 - 5) % 24, collision_time % 100)
       END,
       visibility, rdsfcond, traffctl, light, impactype, true, loccoord IS NOT DISTINCT FROM 'Intersection'
FROM clean_toronto_collisions
WHERE street1 IS NOT NULL
