-- One neighbourhood's accidents per year.
-- uses: import_data
SELECT year, count(*) AS accident_count FROM import_data WHERE neighbourhood = 'Orleans' GROUP BY ALL
