-- Accidents on Mondays and on Fridays.
-- uses: import_data
SELECT day_of_week, count(*) AS accident_count FROM import_data WHERE day_of_week IN ('MONDAY', 'FRIDAY') GROUP BY ALL
