-- Two neighbourhoods' accidents on Monday mornings.
-- uses: import_data
SELECT day_of_week, hour_start, neighbourhood, count(*) AS accident_count
FROM import_data
WHERE neighbourhood IN ('Nepean', 'ByWard Market') AND day_of_week = 'MONDAY' AND hour_start BETWEEN 3 AND 9
GROUP BY ALL
