-- Each located Ottawa collision with the reading of its hour that is nearest to its own point.
-- uses: clean_ottawa_collisions, located_readings
SELECT c.row_id, hour_key, r.row_id AS reading_row_id, station_name,
       2 * 6371.0088 * asin(sqrt(
           sin(radians(r.latitude - c.latitude) / 2) ** 2
           + cos(radians(c.latitude)) * cos(radians(r.latitude))
             * sin(radians(r.longitude - c.longitude) / 2) ** 2)) AS distance_km,
       temperature, weather
FROM clean_ottawa_collisions c
JOIN located_readings r USING (hour_key)
WHERE c.latitude + c.longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY distance_km, r.row_id) = 1
