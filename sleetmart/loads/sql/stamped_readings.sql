-- Raw readings with missing values as null, and their stamp if it is valid.
SELECT row_id, file_no, nullif(date_time, '') AS date_time, obs_year, obs_month, obs_day,
       nullif(obs_time, '') AS obs_time,
       if(isnan(temperature), NULL, temperature) AS temperature,
       if(isnan(dew_point), NULL, dew_point) AS dew_point,
       if(isnan(relative_humidity), NULL, relative_humidity) AS relative_humidity,
       if(isnan(wind_direction), NULL, wind_direction) AS wind_direction,
       if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
       if(isnan(visibility), NULL, visibility) AS visibility,
       if(isnan(pressure), NULL, pressure) AS pressure,
       if(isnan(humidex), NULL, humidex) AS humidex,
       if(isnan(wind_chill), NULL, wind_chill) AS wind_chill,
       nullif(weather, '') AS weather, nullif(station_name, '') AS station_name, nullif(province, '') AS province,
       CASE WHEN obs_year BETWEEN 1 AND 9999 AND regexp_full_match(obs_time, '([01]\d|2[0-3]):[0-5]\d')
            THEN try_cast(printf('%04d-%02d-%02d %s:00', obs_year, obs_month, obs_day, obs_time) AS TIMESTAMP)
       END AS observed_at
FROM weather_readings
