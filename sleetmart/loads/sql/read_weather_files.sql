-- The delivered weather readings.
-- uses: delivered_values
SELECT file_name, line_no, file_group AS file_no, texts[1] AS date_time, integers[2] AS obs_year,
       integers[3] AS obs_month, integers[4] AS obs_day, texts[5] AS obs_time, numbers[6] AS temperature,
       numbers[7] AS dew_point, numbers[8] AS relative_humidity, numbers[9] AS wind_direction,
       numbers[10] AS wind_speed, numbers[11] AS visibility, numbers[12] AS pressure, numbers[13] AS humidex,
       numbers[14] AS wind_chill, texts[15] AS weather, texts[16] AS station_name, texts[17] AS province
FROM delivered_values
WHERE file_kind = 'weather'
