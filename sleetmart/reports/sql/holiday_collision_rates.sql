-- Accidents per day of each holiday, of weekends and of workdays.
-- uses: city_days
WITH rates AS (
    SELECT city, coalesce(holiday_name, if(weekend, 'Weekend', 'Workday')) AS day_type, count(*) AS day_count,
           sum(d.accident_count)::BIGINT AS accident_count, avg(d.accident_count) AS accidents_per_day
    FROM city_days d
    GROUP BY ALL
)
SELECT r.*, r.accidents_per_day / nullif(w.accidents_per_day, 0) AS workday_ratio
FROM rates r
LEFT JOIN rates w ON w.city = r.city AND w.day_type = 'Workday'
