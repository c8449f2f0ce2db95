-- The delivered Toronto reports.
-- uses: delivered_values
SELECT file_name, line_no, texts[1] AS collision_date, integers[2] AS collision_time, integers[3] AS collision_hour,
       texts[4] AS street1, texts[5] AS street2, numbers[6] AS latitude, numbers[7] AS longitude,
       texts[8] AS loccoord, texts[9] AS traffctl, texts[10] AS visibility, texts[11] AS light,
       texts[12] AS rdsfcond, texts[13] AS impactype, texts[14] AS acclass, texts[15] AS hood_name
FROM delivered_values
WHERE file_kind = 'toronto'
