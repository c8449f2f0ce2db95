-- Each accident with every reading of its hour, and the distance from its location to the station.
-- uses: import_accidents, first_collisions, located_readings
SELECT a.accident_key, a.hour_key, a.location_key, r.weather_key, a.is_fatal, l.is_intersection,
       2 * 6371.0088 * asin(sqrt(
           sin(radians(r.latitude - l.latitude) / 2) ** 2
           + cos(radians(l.latitude)) * cos(radians(r.latitude))
             * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
FROM import_accidents a
JOIN first_collisions l USING (location_key)
JOIN located_readings r ON r.hour_key = a.hour_key
