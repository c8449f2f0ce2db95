-- The valid readings with their stations' points.
-- uses: located_readings
SELECT row_id, hour_key, observed_at, station_name, latitude, longitude, temperature, dew_point, relative_humidity,
       wind_direction, wind_speed, visibility, pressure, humidex, wind_chill, weather
FROM located_readings
