-- The year with most accidents.
-- uses: import_data
SELECT year, count(*) AS accident_count FROM import_data GROUP BY ALL ORDER BY accident_count DESC, year LIMIT 1
