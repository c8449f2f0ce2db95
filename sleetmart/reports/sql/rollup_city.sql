-- Accidents per city, most first.
-- uses: import_data
SELECT city, count(*) AS accident_count FROM import_data GROUP BY ALL ORDER BY accident_count DESC
