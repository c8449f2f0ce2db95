-- Both cities' conformed collisions per hour.
-- uses: conform_collisions, stamped_hours
SELECT city, hour_key, observed_at AS hour_at, count(*) AS accident_count, count(*) FILTER (is_fatal) AS fatal_count,
       count(*) FILTER (is_intersection) AS intersection_count
FROM conform_collisions
JOIN stamped_hours USING (hour_key)
GROUP BY ALL
