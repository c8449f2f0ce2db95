-- Accidents at each level of both hierarchies, each level grouped alone.
-- uses: import_data
SELECT level_name, level_value, count(*) AS accident_count
FROM (
    SELECT unnest(['street', 'neighbourhood', 'city', 'year', 'month', 'day', 'hour']) AS level_name,
           unnest([street_name_highway, neighbourhood, city, year::VARCHAR, month, day::VARCHAR,
                   hour_start::VARCHAR]) AS level_value
    FROM import_data
)
GROUP BY ALL
