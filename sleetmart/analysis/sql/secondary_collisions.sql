-- Collisions within an hour after and 250 metres of others.
-- uses: clean_ottawa_collisions
WITH events AS (
    SELECT row_id, latitude, longitude, epoch(collision_date + accident_time::TIME)::BIGINT AS moment
    FROM clean_ottawa_collisions
    WHERE latitude + longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
), pairs AS (
    SELECT a.row_id, b.row_id AS forerunner_row_id, (a.moment - b.moment)::INT AS gap_seconds,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS distance_km
    FROM events a
    JOIN events b ON b.moment < a.moment AND b.moment >= a.moment - 3600
)
SELECT row_id, count(*) OVER (PARTITION BY row_id) AS forerunner_count, forerunner_row_id, gap_seconds, distance_km
FROM pairs
WHERE distance_km <= 0.25
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap_seconds, forerunner_row_id) = 1
