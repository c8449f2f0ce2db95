-- Daily accidents with a seven-day mean and a year-to-date total.
-- uses: city_days
SELECT city, date, accident_count, (count(*) OVER past_week)::INT AS week_days,
       avg(accident_count) OVER past_week AS week_mean,
       (sum(accident_count) OVER (PARTITION BY city, year(date) ORDER BY date))::BIGINT AS year_to_date
FROM city_days
WINDOW past_week AS (PARTITION BY city ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
