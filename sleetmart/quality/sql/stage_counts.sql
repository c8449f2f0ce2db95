-- The row count of every input, stage and loaded table.
-- uses: observed_hours, build_fact_table
SELECT 'station_inventory' AS stage_name, count(*) AS row_count FROM station_inventory
UNION ALL SELECT 'weather_readings', count(*) FROM weather_readings
UNION ALL SELECT 'ottawa_collisions', count(*) FROM ottawa_collisions
UNION ALL SELECT 'toronto_collisions', count(*) FROM toronto_collisions
UNION ALL SELECT 'priority_stations', count(*) FROM priority_stations
UNION ALL SELECT 'priority_readings', count(*) FROM priority_readings
UNION ALL SELECT 'observed_hours', count(*) FROM observed_hours
UNION ALL SELECT 'clean_readings', count(*) FROM clean_readings
UNION ALL SELECT 'clean_ottawa_collisions', count(*) FROM clean_ottawa_collisions
UNION ALL SELECT 'clean_toronto_collisions', count(*) FROM clean_toronto_collisions
UNION ALL SELECT 'import_locations', count(*) FROM first_collisions
UNION ALL SELECT 'import_accidents', count(*) FROM import_accidents
UNION ALL SELECT 'build_fact_table', count(*) FROM build_fact_table
