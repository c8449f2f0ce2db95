-- Combinations of conditions that cover at least one percent of the classified collisions.
-- uses: clean_ottawa_collisions
WITH taken AS (
    SELECT *, collision_classification IN ('Fatal injury', 'Non fatal injury') AS injured
    FROM clean_ottawa_collisions
    WHERE collision_classification IS NOT NULL
)
SELECT environment, light, surface_condition, traffic_control, impact_type, count(*) AS accident_count,
       count(*) FILTER (injured) AS injury_count, avg(injured::INT) AS injury_share,
       avg(injured::INT) / (SELECT nullif(avg(injured::INT), 0) FROM taken) AS lift
FROM taken
GROUP BY CUBE (environment, light, surface_condition, traffic_control, impact_type)
HAVING count(*) * 100 >= (SELECT count(*) FROM taken)
   AND coalesce(environment, light, surface_condition, traffic_control, impact_type) IS NOT NULL
   AND list_count([environment, light, surface_condition, traffic_control, impact_type])
       + bit_count(grouping(environment, light, surface_condition, traffic_control, impact_type)) = 5
