-- Ottawa's three quietest months of 2015.
-- uses: import_data
SELECT city, month, count(*) AS accident_count
FROM import_data
WHERE city = 'Ottawa' AND year = 2015
GROUP BY ALL
ORDER BY accident_count, month
LIMIT 3
