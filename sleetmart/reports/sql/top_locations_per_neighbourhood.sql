-- The three locations with most accidents in each neighbourhood.
-- uses: import_data
SELECT city, neighbourhood,
       (row_number() OVER (area ORDER BY count(*) DESC, location_key))::INT AS location_rank, location_key,
       street_name_highway, intersection_1, intersection_2, count(*) AS accident_count,
       count(*) / sum(count(*)) OVER area AS neighbourhood_share
FROM import_data
GROUP BY city, neighbourhood, location_key, street_name_highway, intersection_1, intersection_2
WINDOW area AS (PARTITION BY city, neighbourhood)
QUALIFY location_rank <= 3
