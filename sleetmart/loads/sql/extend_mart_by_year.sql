-- The accidents of a mart that received the hours, readings and reports from 2017 on after all else.
-- uses: conform_collisions, located_readings, stamped_hours, import_hours, nearest_neighbourhood
WITH hours AS (
    SELECT hour_key, date, hour_start, holiday, year >= 2017 AS is_new,
           row_number() OVER (ORDER BY year >= 2017, hour_key) - 1 AS stored_key
    FROM import_hours
), readings AS (
    SELECT *, row_number() OVER (ORDER BY year(observed_at) >= 2017, row_id) - 1 AS stored_key FROM located_readings
), reports AS (
    SELECT *, if(city = 'Ottawa', row_id IN (SELECT row_id FROM ottawa_collisions WHERE file_year >= 2017),
                 year(collision_date) >= 2017) AS is_late
    FROM conform_collisions
), accidents AS (
    SELECT row_number() OVER (ORDER BY is_late, city DESC, row_id) - 1 AS accident_key, *
    FROM reports
    WHERE is_late OR year(collision_date) < 2017
), locations AS (
    SELECT row_number() OVER (ORDER BY accident_key) - 1 AS location_key, *
    FROM (SELECT * FROM accidents QUALIFY accident_key = min(accident_key) OVER (PARTITION BY city, original_location))
), candidates AS (
    SELECT a.accident_key, a.city, a.row_id, h.stored_key AS hour_key, l.location_key, r.stored_key AS weather_key,
           h.date, h.hour_start, h.holiday, if(a.city = 'Toronto', l.hood_name, n.neighbourhood) AS neighbourhood,
           a.is_late AS new_accident, h.is_new AS new_hour, l.is_late AS new_location,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
    FROM accidents a
    JOIN locations l USING (city, original_location)
    JOIN hours h ON h.hour_key = a.hour_key
    LEFT JOIN nearest_neighbourhood n ON n.row_id = l.row_id
    LEFT JOIN readings r ON r.hour_key = a.hour_key
)
SELECT * EXCLUDE (km)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY km, weather_key) = 1
