-- Ottawa's accidents per year.
-- uses: import_data
SELECT year, count(*) AS accident_count FROM import_data WHERE city = 'Ottawa' GROUP BY ALL
