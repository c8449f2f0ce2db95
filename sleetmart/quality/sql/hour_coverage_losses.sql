-- The readings and collisions that are rejected only for want of an hour, per month.
-- uses: rejected_readings, rejected_collisions
WITH lost AS (
    SELECT observed_at, true AS is_reading
    FROM stamped_readings JOIN rejected_readings USING (row_id)
    WHERE reason = 'no_hour'
    UNION ALL
    SELECT collision_date + to_hours(hour(moment + INTERVAL 30 MINUTE)), false
    FROM timed_ottawa_collisions JOIN rejected_collisions USING (row_id)
    WHERE city = 'Ottawa' AND reason = 'no_hour'
    UNION ALL
    SELECT collision_date + to_hours(collision_hour), false
    FROM dated_toronto_collisions JOIN rejected_collisions USING (row_id)
    WHERE city = 'Toronto' AND reason = 'no_hour'
)
SELECT year(observed_at)::INT AS year, month(observed_at)::INT AS month_no,
       count(DISTINCT observed_at) AS missing_stamps, count(*) FILTER (is_reading) AS lost_readings,
       count(*) FILTER (NOT is_reading) AS lost_collisions,
       count(*) FILTER (NOT is_reading AND has_reading) AS recoverable_collisions
FROM (SELECT *, bool_or(is_reading) OVER (PARTITION BY observed_at) AS has_reading FROM lost)
GROUP BY ALL
