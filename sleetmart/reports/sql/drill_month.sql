-- Ottawa's accidents per month name.
-- uses: import_data
SELECT month, count(*) AS accident_count FROM import_data WHERE city = 'Ottawa' GROUP BY ALL
