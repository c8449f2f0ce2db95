-- The tables after creating, loading, creating, loading and dropping.
-- uses: star_key_statistics
SELECT phase::INT AS phase, table_name, phase < 5 AS table_exists,
       CASE WHEN phase = 1 THEN 0 WHEN phase < 5 THEN row_count END AS row_count
FROM star_key_statistics, range(1, 6) AS phases (phase)
