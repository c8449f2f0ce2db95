-- Each Ottawa location text cut into its streets.
WITH shaped AS (
    SELECT DISTINCT location_text,
           CASE WHEN location_text LIKE '% btwn % & %' THEN 'between_two'
                WHEN location_text LIKE '% @ %' THEN 'at_sign'
                WHEN location_text LIKE '%/%/%' THEN 'slashes'
                WHEN location_text LIKE '% btwn %' THEN 'between_one'
           END AS shape
    FROM ottawa_collisions
    WHERE location_text <> ''
), cut AS (
    SELECT *, CASE shape
                  WHEN 'between_two'
                      THEN split(location_text, 'btwn')[:1] || split(split(location_text, 'btwn')[2], '&')
                  WHEN 'at_sign' THEN split(location_text, '@')[:2]
                  WHEN 'slashes' THEN split(location_text, '/')
                  WHEN 'between_one' THEN split(location_text, 'btwn')[:2]
              END AS pieces
    FROM shaped
), cleaned AS (
    SELECT *, [nullif(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               FOR piece IN pieces] AS streets
    FROM cut
)
SELECT location_text, shape, streets[1] AS street_name_highway, streets[2] AS intersection_1,
       streets[3] AS intersection_2, shape IN ('between_two', 'slashes') AS is_intersection
FROM cleaned
