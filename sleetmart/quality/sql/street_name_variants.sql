-- Street names one edit away from a more frequent one. Edits are counted in code points, not bytes.
-- uses: conform_collisions
WITH streets AS (
    SELECT city, regexp_replace(upper(street_name_highway), ' +', ' ', 'g') AS street_name, count(*) AS accident_count
    FROM conform_collisions
    WHERE street_name_highway IS NOT NULL
    GROUP BY ALL
), shortened AS (
    SELECT city, street_name, place, street_name[:place - 1] || street_name[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(street_name) + 1)) AS place FROM streets)
), pairs AS (
    SELECT city, street_name AS one, rest AS other FROM shortened
    UNION SELECT city, rest, street_name FROM shortened
    UNION SELECT city, a.street_name, b.street_name FROM shortened a JOIN shortened b USING (city, place, rest)
)
SELECT s.*, rival.street_name AS suggested_name, rival.accident_count AS suggested_count
FROM pairs p
JOIN streets s ON s.city = p.city AND s.street_name = p.one
JOIN streets rival ON rival.city = p.city AND rival.street_name = p.other AND rival.accident_count > s.accident_count
QUALIFY row_number() OVER (PARTITION BY s.city, s.street_name ORDER BY suggested_count DESC, suggested_name) = 1
