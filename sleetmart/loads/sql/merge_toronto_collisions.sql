-- The accidents of a mart that received Toronto's later deliveries after all else.
-- uses: conform_collisions, located_readings, stamped_hours, nearest_neighbourhood
WITH dated AS (
    SELECT *, split_part(collision_date, ' ', 1) AS written,
           CASE WHEN regexp_matches(collision_date, '^\d{4}-\d\d-\d\d') THEN try_cast(collision_date[:10] AS DATE)
                WHEN regexp_full_match(written, '\d{4}/\d\d?/\d\d?') THEN try_strptime(written, '%Y/%m/%d')::DATE
                WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')::DATE
           END AS date
    FROM toronto_late_collisions
), reports AS (
    SELECT city, NULL::INT AS delivery_no, row_id, hour_key, original_location, latitude, longitude, hood_name
    FROM conform_collisions
    UNION ALL
    SELECT 'Toronto', delivery_no, row_id, hour_key, street1, if(isnan(latitude), NULL, latitude),
           if(isnan(longitude), NULL, longitude), nullif(regexp_replace(hood_name, '\(\d+\)', '', 'g'), '')
    FROM dated
    JOIN stamped_hours ON observed_at::DATE = date AND obs_time = printf('%02d:00', collision_hour)
    WHERE street1 <> ''
), accidents AS (
    SELECT row_number() OVER (ORDER BY delivery_no NULLS FIRST, city DESC, row_id) - 1 AS accident_key, * FROM reports
), locations AS (
    SELECT row_number() OVER (ORDER BY accident_key) - 1 AS location_key, *
    FROM (SELECT * FROM accidents QUALIFY accident_key = min(accident_key) OVER (PARTITION BY city, original_location))
), candidates AS (
    SELECT a.accident_key, a.city, a.delivery_no, a.row_id, a.hour_key, l.location_key, r.weather_key,
           if(a.city = 'Toronto', l.hood_name, n.neighbourhood) AS neighbourhood,
           l.delivery_no IS NOT NULL AS new_location,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
    FROM accidents a
    JOIN locations l USING (city, original_location)
    LEFT JOIN nearest_neighbourhood n ON n.row_id = l.row_id
    LEFT JOIN located_readings r ON r.hour_key = a.hour_key
)
SELECT * EXCLUDE (km)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY km, weather_key) = 1
