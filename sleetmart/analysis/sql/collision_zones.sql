-- Ten steps of weighted k-means from the neighbourhood points.
-- uses: first_collisions, import_accidents, geocode_neighbourhoods, city_centres
WITH RECURSIVE points AS (
    SELECT l.location_key, l.latitude, l.longitude,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(c.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - l.longitude) / 2) ** 2)) AS km,
           count(*) AS weight
    FROM first_collisions l
    JOIN import_accidents a USING (location_key)
    JOIN city_centres c ON c.city = l.city
    WHERE l.city = 'Ottawa' AND km <= 75
    GROUP BY ALL
), seeds AS (
    SELECT min(row_id) AS zone_id, p.latitude, p.longitude,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(c.latitude - p.latitude) / 2) ** 2
               + cos(radians(p.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - p.longitude) / 2) ** 2)) AS km
    FROM geocode_neighbourhoods p, city_centres c
    WHERE c.city = 'Ottawa' AND km <= 75
    GROUP BY ALL
), zones AS (
    SELECT 0 AS step, zone_id, latitude, longitude, 0::BIGINT AS location_count, 0::BIGINT AS accident_count
    FROM seeds
    UNION ALL
    SELECT step + 1, zone_id,
           coalesce(sum(weight * latitude) FILTER (is_member) / sum(weight) FILTER (is_member), zone_latitude),
           coalesce(sum(weight * longitude) FILTER (is_member) / sum(weight) FILTER (is_member), zone_longitude),
           count(weight) FILTER (is_member), coalesce(sum(weight) FILTER (is_member), 0)
    FROM (
        SELECT z.step, z.zone_id, z.latitude AS zone_latitude, z.longitude AS zone_longitude, p.latitude,
               p.longitude, p.weight,
               2 * 6371.0088 * asin(sqrt(
                   sin(radians(z.latitude - p.latitude) / 2) ** 2
                   + cos(radians(p.latitude)) * cos(radians(z.latitude))
                     * sin(radians(z.longitude - p.longitude) / 2) ** 2)) AS zone_km,
               row_number() OVER (PARTITION BY p.location_key ORDER BY zone_km, z.zone_id) = 1 AS is_member
        FROM zones z
        LEFT JOIN points p ON true
        WHERE z.step < 10
    )
    GROUP BY step, zone_id, zone_latitude, zone_longitude
)
SELECT * EXCLUDE (step) FROM zones WHERE step = 10
