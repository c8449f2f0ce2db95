-- The latest earlier reading, at most three hours old, for each accident without a fact.
-- uses: import_accidents, build_fact_table, stamped_hours, first_collisions, located_readings
WITH candidates AS (
    SELECT a.accident_key, r.weather_key, r.station_name,
           date_diff('minute', r.observed_at, h.observed_at)::INT AS age_minutes,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
    FROM (SELECT * FROM import_accidents ANTI JOIN build_fact_table USING (accident_key)) a
    JOIN stamped_hours h ON h.hour_key = a.hour_key
    JOIN first_collisions l ON l.location_key = a.location_key
    LEFT JOIN located_readings r
        ON r.observed_at < h.observed_at AND r.observed_at >= h.observed_at - INTERVAL 180 MINUTE
)
SELECT * EXCLUDE (km)
FROM candidates
QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY age_minutes, km, weather_key) = 1
