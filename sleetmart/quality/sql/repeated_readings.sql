-- Stations with several readings for one stamp.
-- uses: stamped_readings
SELECT station_name, observed_at, count(*) AS reading_count,
       count(DISTINCT (temperature, dew_point, relative_humidity, wind_direction, wind_speed, visibility, pressure,
                       humidex, wind_chill, weather)) AS version_count,
       min(row_id) AS first_row_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM stamped_readings
WHERE station_name IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
