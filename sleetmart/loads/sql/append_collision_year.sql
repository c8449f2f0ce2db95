-- The accidents of a mart that received Ottawa's 2017 file after all else.
-- uses: conform_collisions, located_readings
WITH reports AS (
    SELECT *, city = 'Ottawa' AND row_id IN (SELECT row_id FROM ottawa_collisions WHERE file_year = 2017) AS is_late
    FROM conform_collisions
), accidents AS (
    SELECT row_number() OVER (ORDER BY is_late, city DESC, row_id) - 1 AS accident_key, * FROM reports
), locations AS (
    SELECT row_number() OVER (ORDER BY accident_key) - 1 AS location_key, *
    FROM (SELECT * FROM accidents QUALIFY accident_key = min(accident_key) OVER (PARTITION BY city, original_location))
), candidates AS (
    SELECT a.accident_key, a.city, a.row_id, a.hour_key, l.location_key, r.weather_key, a.is_late AS new_accident,
           l.is_late AS new_location,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
    FROM accidents a
    JOIN locations l USING (city, original_location)
    LEFT JOIN located_readings r ON r.hour_key = a.hour_key
)
SELECT * EXCLUDE (km)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY km, weather_key) = 1
