-- The five neighbourhoods with most accidents.
-- uses: rollup_neighbourhood
SELECT * FROM rollup_neighbourhood ORDER BY accident_count DESC, neighbourhood NULLS LAST LIMIT 5
