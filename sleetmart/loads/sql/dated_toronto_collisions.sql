-- Toronto's reports with their written date, plain neighbourhood names and missing values as null.
SELECT row_id,
       CASE WHEN regexp_matches(collision_date, '^\d{4}-\d\d-\d\d') AND collision_date NOT LIKE '0000%'
            THEN try_cast(collision_date[:10] AS DATE)
       END AS collision_date,
       collision_time, collision_hour, nullif(street1, '') AS street1, nullif(street2, '') AS street2,
       if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
       nullif(loccoord, '') AS loccoord,
       nullif(traffctl, '') AS traffctl, nullif(visibility, '') AS visibility, nullif(light, '') AS light,
       nullif(rdsfcond, '') AS rdsfcond, nullif(impactype, '') AS impactype, nullif(acclass, '') AS acclass,
       nullif(regexp_replace(hood_name, '\(\d+\)', '', 'g'), '') AS hood_name
FROM toronto_collisions
