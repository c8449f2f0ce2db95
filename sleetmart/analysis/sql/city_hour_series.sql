-- Each city's full hours with their accidents and the reading nearest to the centre.
-- uses: stamped_hours, city_centres, located_readings, import_accidents
WITH nearest AS (
    SELECT c.city, r.*,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - c.latitude) / 2) ** 2
               + cos(radians(c.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - c.longitude) / 2) ** 2)) AS km
    FROM located_readings r, city_centres c
    QUALIFY row_number() OVER (PARTITION BY city, hour_key ORDER BY km, weather_key) = 1
), counts AS (
    SELECT city, hour_key, count(*) AS accidents FROM import_accidents GROUP BY ALL
), grid AS (
    SELECT city, hour_key, observed_at AS hour_at FROM stamped_hours, city_centres WHERE minute(observed_at) = 0
)
SELECT grid.*, coalesce(accidents, 0) AS accident_count, weather_key, temperature, wind_speed, visibility, weather
FROM grid
LEFT JOIN counts USING (city, hour_key)
LEFT JOIN nearest USING (city, hour_key)
