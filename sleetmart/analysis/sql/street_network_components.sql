-- Streets, each with the first name that it reaches through crossings. Only a street that comes before all its
-- neighbours can name a network, so the search starts from those.
-- uses: conform_collisions
WITH RECURSIVE named AS (
    SELECT city, row_id, unnest([street_name_highway, intersection_1, intersection_2]) AS street_name
    FROM conform_collisions
), links AS (
    SELECT DISTINCT city, a.street_name, b.street_name AS other
    FROM named a
    JOIN named b USING (city, row_id)
    WHERE a.street_name IS NOT NULL AND b.street_name IS NOT NULL
), streets AS (
    SELECT city, street_name, count(*) - 1 AS link_count, min(other) AS first_neighbour FROM links GROUP BY ALL
), reached AS (
    SELECT city, street_name, street_name AS origin FROM streets WHERE street_name = first_neighbour
    UNION
    SELECT city, other, origin FROM reached JOIN links USING (city, street_name)
), labelled AS (
    SELECT city, street_name, link_count, min(origin) AS network_name
    FROM reached
    JOIN streets USING (city, street_name)
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY city, network_name) AS network_size FROM labelled
