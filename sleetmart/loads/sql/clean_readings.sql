-- Priority readings within all limits, with their hour and key.
-- uses: priority_readings, stamped_hours, monthly_limits
SELECT row_number() OVER (ORDER BY row_id) - 1 AS weather_key, row_id, hour_key, observed_at, station_name,
       temperature, dew_point, relative_humidity, wind_direction, wind_speed, visibility, pressure, humidex,
       wind_chill, weather
FROM priority_readings
JOIN stamped_hours USING (obs_year, obs_month, obs_day, obs_time)
JOIN monthly_limits USING (obs_month)
WHERE temperature BETWEEN low AND high AND dew_point BETWEEN low AND high AND relative_humidity BETWEEN 0 AND 100
  AND coalesce(wind_direction, 0) BETWEEN 0 AND 36 AND coalesce(wind_speed, 0) >= 0 AND coalesce(visibility, 0) >= 0
