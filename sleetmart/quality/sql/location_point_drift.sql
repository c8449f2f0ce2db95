-- How far each location's collisions lie from its point.
-- uses: conform_collisions, first_collisions
WITH measured AS (
    SELECT l.location_key, l.city,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(c.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - l.longitude) / 2) ** 2)) AS km
    FROM conform_collisions c
    JOIN first_collisions l USING (city, original_location)
)
SELECT location_key, city, count(*) AS accident_count, count(km) AS measured_count,
       count(*) FILTER (km > 0.5) AS far_count, avg(km) AS mean_km, max(km) AS max_km
FROM measured
GROUP BY ALL
