-- Monthly limits 30 degrees beyond the median daily high and low.
-- uses: priority_readings, stamped_readings
WITH readings AS (
    SELECT * FROM stamped_readings SEMI JOIN priority_readings USING (row_id) WHERE observed_at IS NOT NULL
), days AS (
    SELECT obs_month, max(temperature) AS high, min(temperature) AS low
    FROM readings
    GROUP BY station_name, obs_year, obs_month, obs_day
), limits AS (
    SELECT obs_month, count(*) AS station_days, list(high ORDER BY high)[(count(*) + 1) // 2] AS typical_high,
           list(low ORDER BY low)[(count(*) + 1) // 2] AS typical_low, ceil(typical_high + 30) AS proposed_high,
           floor(typical_low - 30) AS proposed_low
    FROM days
    GROUP BY obs_month
)
SELECT limits.*, count(*) FILTER (temperature > proposed_high OR temperature < proposed_low) AS outside_count
FROM limits
JOIN readings USING (obs_month)
GROUP BY ALL
