-- Ottawa's reports with each date read in the format of its file.
SELECT row_id, file_year, nullif(location_text, '') AS location_text,
       if(isnan(longitude), NULL, longitude) AS longitude,
       if(isnan(latitude), NULL, latitude) AS latitude,
       CASE WHEN contains(collision_date, '0000') THEN NULL
            WHEN file_year = 2017 AND regexp_full_match(collision_date, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(collision_date, '%m/%d/%Y')::DATE
            WHEN file_year <> 2017 AND regexp_full_match(collision_date, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(collision_date, '%Y-%m-%d')::DATE
       END AS collision_date,
       nullif(collision_time, '') AS collision_time, nullif(environment, '') AS environment,
       nullif(light, '') AS light, nullif(surface_condition, '') AS surface_condition,
       nullif(traffic_control, '') AS traffic_control,
       nullif(collision_classification, '') AS collision_classification, nullif(impact_type, '') AS impact_type
FROM ottawa_collisions
