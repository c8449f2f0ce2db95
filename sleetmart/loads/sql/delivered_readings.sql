-- The delivered readings in source order.
-- uses: read_weather_files
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * FROM read_weather_files
