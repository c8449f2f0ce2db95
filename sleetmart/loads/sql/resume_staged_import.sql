-- What a load that stops inside its collisions command must hold once it is resumed.
-- uses: star_key_statistics
SELECT table_name, command_name, finished_in, row_count, distinct_keys, max_key
FROM star_key_statistics
JOIN (VALUES ('hours', 'hours', 1), ('weather', 'weather', 1), ('locations', 'collisions', 2),
             ('accidents', 'collisions', 2), ('accident_facts', 'facts', 2)
     ) AS writers (table_name, command_name, finished_in) USING (table_name)
