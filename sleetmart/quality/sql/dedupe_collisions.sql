-- Each set of reports that differ only in their row_id.
SELECT 'Ottawa' AS city, min(row_id) AS row_id, max(row_id) AS last_row_id, count(*) AS copy_count
FROM ottawa_collisions
GROUP BY file_year, if(isnan(longitude), NULL, longitude), if(isnan(latitude), NULL, latitude),
         [nullif(cell, '') FOR cell IN [location_text, collision_date, collision_time, environment, light,
                                        surface_condition, traffic_control, collision_classification, impact_type]]
UNION ALL
SELECT 'Toronto', min(row_id), max(row_id), count(*)
FROM toronto_collisions
GROUP BY collision_time, collision_hour, if(isnan(longitude), NULL, longitude), if(isnan(latitude), NULL, latitude),
         [nullif(cell, '') FOR cell IN [collision_date, street1, street2, loccoord, traffctl, visibility, light,
                                        rdsfcond, impactype, acclass, hood_name]]
