-- Ottawa's accidents per day of the month.
-- uses: import_data
SELECT day, count(*) AS accident_count FROM import_data WHERE city = 'Ottawa' GROUP BY ALL
