-- Ottawa's reports that have a date and a valid clock, with the moment that these give.
-- uses: combine_collision_years
SELECT *, collision_date + try_strptime(upper(collision_time), '%I:%M:%S %p')::TIME AS moment
FROM combine_collision_years
WHERE collision_date IS NOT NULL
  AND regexp_full_match(upper(collision_time), '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
