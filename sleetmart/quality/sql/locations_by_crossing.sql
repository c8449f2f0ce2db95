-- Toronto's crossings, and the facts that would change if each were a location.
-- uses: conform_collisions, import_accidents, import_locations, build_fact_table, located_readings
WITH reports AS (
    SELECT *, min(row_id) OVER (PARTITION BY original_location, intersection_2) AS first_row_id
    FROM conform_collisions
    WHERE city = 'Toronto'
), candidates AS (
    SELECT c.row_id, r.weather_key, r.station_name,
           2 * 6371.0088 * asin(sqrt(
               sin(radians(r.latitude - l.latitude) / 2) ** 2
               + cos(radians(l.latitude)) * cos(radians(r.latitude))
                 * sin(radians(r.longitude - l.longitude) / 2) ** 2)) AS km
    FROM reports c
    JOIN reports l ON l.row_id = c.first_row_id
    JOIN located_readings r ON r.hour_key = c.hour_key
), rematched AS (
    SELECT row_id, first(station_name ORDER BY km, weather_key) AS station_name FROM candidates GROUP BY row_id
), compared AS (
    SELECT x.row_id, a.location_key, x.original_location, x.intersection_2, x.longitude, x.latitude,
           x.hood_name AS neighbourhood, f.accident_key AS fact,
           x.hood_name IS DISTINCT FROM l.neighbourhood AS moved, m.station_name <> r.station_name AS other_station
    FROM reports c
    JOIN reports x ON x.row_id = c.first_row_id
    JOIN import_accidents a ON a.city = c.city AND a.row_id = c.row_id
    JOIN import_locations l ON l.location_key = a.location_key
    LEFT JOIN build_fact_table f ON f.accident_key = a.accident_key
    LEFT JOIN located_readings r ON r.weather_key = f.weather_key
    LEFT JOIN rematched m ON m.row_id = c.row_id
)
SELECT row_number() OVER (ORDER BY row_id) - 1 AS crossing_key, location_key, original_location, intersection_2,
       longitude, latitude, neighbourhood, count(*) AS accident_count, count(fact) AS fact_count,
       count(fact) FILTER (moved) AS neighbourhood_changes, count(fact) FILTER (other_station) AS station_changes,
       count(fact) FILTER (moved OR other_station) AS changed_facts
FROM compared
GROUP BY row_id, location_key, original_location, intersection_2, longitude, latitude, neighbourhood
