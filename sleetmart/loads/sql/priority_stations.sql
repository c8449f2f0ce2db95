-- Ontario's stations within 75 km of either city, after their signs are repaired.
-- uses: city_centres
WITH repaired AS (
    SELECT row_id, nullif(station_name, '') AS station_name, province, abs(latitude) AS latitude,
           -abs(longitude) AS longitude, if(isnan(elevation), NULL, elevation) AS elevation
    FROM station_inventory
    WHERE province = 'ONTARIO' AND isfinite(latitude) AND isfinite(longitude)
), measured AS (
    SELECT s.*, c.city,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(c.latitude - s.latitude) / 2) ** 2
               + cos(radians(s.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - s.longitude) / 2) ** 2)) AS km
    FROM repaired s, city_centres c
)
SELECT row_id, station_name, province, latitude, longitude, elevation,
       min(km) FILTER (city = 'Ottawa') AS distance_to_ottawa,
       min(km) FILTER (city = 'Toronto') AS distance_to_toronto
FROM measured
GROUP BY ALL
HAVING min(km) <= 75
