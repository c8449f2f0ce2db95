-- Ottawa's accidents per hour of the day.
-- uses: import_data
SELECT hour_start, count(*) AS accident_count FROM import_data WHERE city = 'Ottawa' GROUP BY ALL
