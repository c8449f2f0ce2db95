-- Priority station names with several points.
-- uses: priority_stations, clean_readings
WITH measured AS (
    SELECT DISTINCT station_name, s.latitude, s.longitude,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(s.latitude - k.latitude) / 2) ** 2
               + cos(radians(k.latitude)) * cos(radians(s.latitude))
                 * sin(radians(s.longitude - k.longitude) / 2) ** 2)) AS km
    FROM priority_stations s
    JOIN (SELECT * FROM priority_stations QUALIFY row_id = min(row_id) OVER (PARTITION BY station_name)) k
        USING (station_name)
)
SELECT station_name, count(*) AS point_count, max(km) AS farthest_km,
       (SELECT count(*) FROM clean_readings r WHERE r.station_name = m.station_name) AS reading_count
FROM measured m
GROUP BY station_name
HAVING count(*) > 1
