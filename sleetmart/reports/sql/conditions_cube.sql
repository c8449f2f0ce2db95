-- Accident and fatal counts for every subset of five attributes.
-- uses: import_data
SELECT grouping(city, year, environment, road_surface, visibility)::INT AS pooled_mask, city, year, environment,
       road_surface, visibility, count(*) AS accident_count, count(*) FILTER (is_fatal) AS fatal_count
FROM import_data
GROUP BY CUBE (city, year, environment, road_surface, visibility)
HAVING count(*) > 0
