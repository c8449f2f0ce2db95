-- The facts of a CSV delivery, with the lines that their accidents and readings came from.
-- uses: delivered_stations as station_inventory, delivered_readings as weather_readings
-- uses: delivered_ottawa_collisions as ottawa_collisions, delivered_toronto_collisions as toronto_collisions
-- uses: build_fact_table, import_accidents, clean_readings
WITH reports AS (
    SELECT 'Ottawa' AS city, row_id, file_name, line_no FROM ottawa_collisions
    UNION ALL
    SELECT 'Toronto', row_id, file_name, line_no FROM toronto_collisions
)
SELECT f.*, c.file_name, c.line_no, w.file_name AS reading_file_name, w.line_no AS reading_line_no
FROM build_fact_table f
JOIN import_accidents a ON a.accident_key = f.accident_key
JOIN reports c ON c.city = a.city AND c.row_id = a.row_id
JOIN clean_readings r ON r.weather_key = f.weather_key
JOIN weather_readings w ON w.row_id = r.row_id
