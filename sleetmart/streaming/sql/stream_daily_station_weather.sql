-- Each station's daily temperatures, resends counted once.
-- uses: stamped_readings, monthly_limits
SELECT station_name, observed_at::DATE AS date, count(*) AS reading_count, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM (
    SELECT DISTINCT station_name, observed_at, temperature
    FROM stamped_readings
    JOIN monthly_limits USING (obs_month)
    WHERE station_name IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN low AND high
)
GROUP BY ALL
