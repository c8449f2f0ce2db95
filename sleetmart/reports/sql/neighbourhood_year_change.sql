-- Each neighbourhood's accidents per year, against the year before.
-- uses: import_data, import_hours
WITH counts AS (
    SELECT city, neighbourhood, y.year, count(*) FILTER (f.year = y.year) AS accident_count,
           if(y.year - 1 IN (SELECT year FROM import_hours), count(*) FILTER (f.year = y.year - 1), NULL)
               AS previous_count
    FROM import_data f, (SELECT DISTINCT year FROM import_hours) y
    GROUP BY city, neighbourhood, y.year
)
SELECT *, (accident_count - previous_count) / nullif(previous_count, 0) AS change_ratio FROM counts
