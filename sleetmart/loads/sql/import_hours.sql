-- The hour dimension.
-- uses: stamped_hours
SELECT hour_key, hour(observed_at)::INT AS hour_start, ((hour(observed_at) + 1) % 24)::INT AS hour_end,
       observed_at::DATE AS date, upper(dayname(observed_at)) AS day_of_week, obs_day AS day,
       upper(monthname(observed_at)) AS month, obs_year AS year, isodow(observed_at) >= 6 AS weekend,
       holiday_date IS NOT NULL AS holiday, holiday_name
FROM stamped_hours
LEFT JOIN holiday_dates ON holiday_date = observed_at::DATE
