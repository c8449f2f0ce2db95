-- Ottawa's fatal accidents of 2014 in the dark and in humid air.
-- uses: import_data
SELECT month, city, relative_humidity, visibility, count(*) AS accident_count
FROM import_data
WHERE city = 'Ottawa' AND year = 2014 AND is_fatal AND contains(visibility, 'Dark') AND relative_humidity > 50
GROUP BY ALL
