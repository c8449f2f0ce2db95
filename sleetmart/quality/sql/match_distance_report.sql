-- The distance to the matched station, and how often a station that reports at other times is nearer.
-- uses: import_data, import_weather, first_collisions
WITH stations AS (
    SELECT DISTINCT station_name, latitude, longitude FROM import_weather
), distances AS (
    SELECT l.location_key, s.station_name,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(s.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(s.latitude))
                 * sin(radians(s.longitude - l.longitude) / 2) ** 2)) AS km
    FROM first_collisions l, stations s
), compared AS (
    SELECT *, min(km) OVER (PARTITION BY location_key) AS nearest_km FROM distances
)
SELECT city, station_name, count(*) AS fact_count, count(*) - count(km) AS unlocated_count,
       count(*) FILTER (nearest_km < km) AS fallback_count, avg(km) AS mean_km, max(km) AS max_km
FROM import_data
JOIN compared USING (location_key, station_name)
GROUP BY ALL
