-- Readings far from the median of their hour's stations around the same city.
-- uses: located_readings, city_centres
WITH placed AS (
    SELECT r.*, c.city,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(c.latitude - r.latitude) / 2) ** 2
               + cos(radians(r.latitude)) * cos(radians(c.latitude))
                 * sin(radians(c.longitude - r.longitude) / 2) ** 2)) AS km
    FROM located_readings r, city_centres c
    QUALIFY row_number() OVER (PARTITION BY station_name, hour_key ORDER BY weather_key, km, city) = 1
), medians AS (
    SELECT city, hour_key, count(*)::INT AS station_count,
           list(temperature ORDER BY temperature)[(count(*) + 1) // 2] AS median_temperature
    FROM placed
    GROUP BY city, hour_key
)
SELECT weather_key, hour_key, city, station_name, station_count, temperature, median_temperature
FROM placed
JOIN medians USING (city, hour_key)
WHERE station_count >= 3 AND abs(temperature - median_temperature) > 8.05
