-- The first clean reading of each station and stamp.
-- uses: clean_readings
SELECT * FROM clean_readings QUALIFY weather_key = min(weather_key) OVER (PARTITION BY station_name, hour_key)
