-- The delivered station inventories.
-- uses: delivered_values
SELECT file_name, line_no, texts[1] AS station_name, texts[2] AS province, numbers[3] AS latitude,
       numbers[4] AS longitude, numbers[5] AS elevation
FROM delivered_values
WHERE file_kind = 'stations'
