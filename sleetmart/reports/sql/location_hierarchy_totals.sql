-- Subtotals from the grand total down to streets, with each node's share of its parent.
-- uses: import_data
WITH nodes AS (
    SELECT (3 - grouping(city) - grouping(neighbourhood) - grouping(street_name_highway))::INT AS depth, city,
           neighbourhood, street_name_highway, count(*) AS accident_count
    FROM import_data
    GROUP BY ROLLUP (city, neighbourhood, street_name_highway)
    HAVING count(*) > 0
)
SELECT *, if(depth > 0, accident_count / sum(accident_count) OVER siblings, NULL) AS parent_share
FROM nodes
WINDOW siblings AS (PARTITION BY depth, if(depth > 1, city, NULL), if(depth > 2, neighbourhood, NULL))
