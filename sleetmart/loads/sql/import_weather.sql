-- The weather dimension.
-- uses: located_readings
SELECT weather_key, station_name, longitude, latitude, temperature, visibility, wind_speed, wind_chill,
       round(wind_direction)::INT AS wind_direction, pressure, relative_humidity, humidex, weather
FROM located_readings
