-- The keyed stamps of the first weather file.
-- uses: stamped_readings
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS hour_key, obs_year, obs_month, obs_day, obs_time,
       min(row_id) AS first_row_id, observed_at
FROM stamped_readings
WHERE file_no = 1 AND observed_at IS NOT NULL
GROUP BY obs_year, obs_month, obs_day, obs_time, observed_at
