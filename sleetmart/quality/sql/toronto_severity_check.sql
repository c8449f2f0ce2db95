-- Toronto's accidents per year by the severity that their reports state.
-- uses: clean_toronto_collisions
SELECT year(collision_date)::INT AS year, count(*) AS accident_count,
       count(*) FILTER (trim(acclass, ' ') ILIKE 'fatal') AS reported_fatal, count(*) - count(acclass) AS unclassified,
       avg((trim(acclass, ' ') ILIKE 'fatal')::INT) AS fatal_share
FROM clean_toronto_collisions
WHERE street1 IS NOT NULL
GROUP BY ALL
