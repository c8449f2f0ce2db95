-- Accidents per street, most first.
-- uses: import_data
SELECT street_name_highway, count(*) AS accident_count FROM import_data GROUP BY ALL ORDER BY accident_count DESC
