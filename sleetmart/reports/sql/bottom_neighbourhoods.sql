-- The five neighbourhoods with fewest accidents.
-- uses: rollup_neighbourhood
SELECT * FROM rollup_neighbourhood ORDER BY accident_count, neighbourhood NULLS LAST LIMIT 5
