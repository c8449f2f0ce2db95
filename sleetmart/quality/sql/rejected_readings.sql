-- The readings that are not clean, each with the first reason that applies.
-- uses: stamped_readings, priority_stations, priority_readings, monthly_limits, clean_readings
SELECT row_id, file_no,
       CASE WHEN (station_name IN (SELECT station_name FROM priority_stations)) IS NOT TRUE THEN 'not_priority_station'
            WHEN row_id NOT IN (SELECT row_id FROM priority_readings) THEN 'missing_field'
            WHEN observed_at IS NULL THEN 'bad_stamp'
            WHEN temperature NOT BETWEEN low AND high THEN 'temperature_range'
            WHEN dew_point NOT BETWEEN low AND high THEN 'dew_point_range'
            WHEN relative_humidity NOT BETWEEN 0 AND 100 THEN 'humidity_range'
            WHEN wind_speed < 0 THEN 'wind_speed_range'
            WHEN wind_direction NOT BETWEEN 0 AND 36 THEN 'wind_direction_range'
            WHEN visibility < 0 THEN 'visibility_range'
            ELSE 'no_hour'
       END AS reason
FROM stamped_readings
LEFT JOIN monthly_limits USING (obs_month)
WHERE row_id NOT IN (SELECT row_id FROM clean_readings)
