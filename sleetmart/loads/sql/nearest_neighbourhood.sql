-- The neighbourhood nearest to each Ottawa report's own point.
-- uses: combine_collision_years, geocode_neighbourhoods
SELECT c.row_id, p.place_name AS neighbourhood,
       2 * 6371.0088 * asin(sqrt(
           sin(radians(p.latitude - c.latitude) / 2) ** 2
           + cos(radians(c.latitude)) * cos(radians(p.latitude))
             * sin(radians(p.longitude - c.longitude) / 2) ** 2)) AS distance_km
FROM combine_collision_years c
LEFT JOIN geocode_neighbourhoods p ON c.latitude + c.longitude + p.latitude + p.longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY distance_km, p.row_id) = 1
