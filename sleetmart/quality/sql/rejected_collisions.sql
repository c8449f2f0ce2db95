-- The reports that get no fact, each with the first reason that applies.
-- uses: import_accidents, build_fact_table
WITH judged AS (
    SELECT 'Ottawa' AS city, row_id,
           CASE WHEN collision_date IS NULL THEN 'bad_date'
                WHEN row_id NOT IN (SELECT row_id FROM timed_ottawa_collisions) THEN 'bad_time'
                WHEN row_id NOT IN (SELECT row_id FROM clean_ottawa_collisions) THEN 'no_hour'
                WHEN location_text IS NULL THEN 'no_location'
                WHEN shape IS NULL THEN 'unparsed_location'
                ELSE 'no_weather'
           END AS reason
    FROM combine_collision_years
    LEFT JOIN split_locations USING (location_text)
    UNION ALL
    SELECT 'Toronto', row_id,
           CASE WHEN collision_date IS NULL THEN 'bad_date'
                WHEN (collision_hour BETWEEN 0 AND 23) IS NOT TRUE THEN 'bad_time'
                WHEN row_id NOT IN (SELECT row_id FROM clean_toronto_collisions) THEN 'no_hour'
                WHEN street1 IS NULL THEN 'no_location'
                ELSE 'no_weather'
           END
    FROM dated_toronto_collisions
)
SELECT *
FROM judged
ANTI JOIN (SELECT city, row_id FROM import_accidents JOIN build_fact_table USING (accident_key)) USING (city, row_id)
