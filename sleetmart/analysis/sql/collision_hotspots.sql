-- Dense map cells, each with the lowest cell that it reaches through touching ones.
-- uses: conform_collisions
WITH RECURSIVE dense AS (
    SELECT city, floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x,
           count(*) AS accident_count
    FROM conform_collisions
    WHERE latitude + longitude IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
    GROUP BY city, cell_y, cell_x
    QUALIFY count(*) >= 2 * avg(count(*)) OVER (PARTITION BY city)
), reached AS (
    SELECT *, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT d.*, r.origin
    FROM reached r
    CROSS JOIN range(-1, 2) AS north (step)
    CROSS JOIN range(-1, 2) AS east (step)
    JOIN dense d ON d.city = r.city AND d.cell_y = r.cell_y + north.step AND d.cell_x = r.cell_x + east.step
), labelled AS (
    SELECT city, cell_y, cell_x, accident_count, min(origin)[1] AS hotspot_y, min(origin)[2] AS hotspot_x
    FROM reached
    GROUP BY city, cell_y, cell_x, accident_count
)
SELECT *, count(*) OVER hotspot AS hotspot_cells, (sum(accident_count) OVER hotspot)::BIGINT AS hotspot_accidents
FROM labelled
WINDOW hotspot AS (PARTITION BY city, hotspot_y, hotspot_x)
