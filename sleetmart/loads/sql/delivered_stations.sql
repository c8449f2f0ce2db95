-- The delivered stations in source order.
-- uses: read_station_files
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * FROM read_station_files
