-- The delivered Ottawa reports.
-- uses: delivered_values
SELECT file_name, line_no, file_group AS file_year, texts[1] AS location_text, numbers[2] AS longitude,
       numbers[3] AS latitude, texts[4] AS collision_date, texts[5] AS collision_time, texts[6] AS environment,
       texts[7] AS light, texts[8] AS surface_condition, texts[9] AS traffic_control,
       texts[10] AS collision_classification, texts[11] AS impact_type
FROM delivered_values
WHERE file_kind = 'ottawa'
