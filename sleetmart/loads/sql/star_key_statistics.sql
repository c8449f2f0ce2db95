-- The counts and the highest key of each table of the star.
-- uses: observed_hours, clean_readings, first_collisions, import_accidents, build_fact_table
SELECT 'hours' AS table_name, count(*) AS row_count, count(DISTINCT hour_key) AS distinct_keys,
       max(hour_key) AS max_key
FROM observed_hours
UNION ALL SELECT 'weather', count(*), count(DISTINCT weather_key), max(weather_key) FROM clean_readings
UNION ALL SELECT 'locations', count(*), count(DISTINCT location_key), max(location_key) FROM first_collisions
UNION ALL SELECT 'accidents', count(*), count(DISTINCT accident_key), max(accident_key) FROM import_accidents
UNION ALL SELECT 'accident_facts', count(*), count(DISTINCT accident_key), max(accident_key) FROM build_fact_table
