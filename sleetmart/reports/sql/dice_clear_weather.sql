-- Ottawa's accidents of 2014 that both the report and the station call clear.
-- uses: import_data
SELECT year, city, weather, environment, count(*) AS accident_count
FROM import_data
WHERE year = 2014 AND city = 'Ottawa' AND weather = 'Clear' AND environment = 'Clear'
GROUP BY ALL
