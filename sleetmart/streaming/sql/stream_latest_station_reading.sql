-- Each priority station's latest complete reading.
-- uses: stamped_readings, priority_readings
SELECT station_name, observed_at, row_id, temperature, relative_humidity, weather,
       count(*) OVER (PARTITION BY station_name) AS reading_count
FROM stamped_readings
SEMI JOIN priority_readings USING (row_id)
WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY observed_at DESC, row_id) = 1
