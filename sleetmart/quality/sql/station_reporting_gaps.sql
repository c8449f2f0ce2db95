-- Consecutive clean readings of a station that are more than three hours apart.
-- uses: clean_readings
SELECT station_name, observed_at AS last_seen,
       lead(observed_at) OVER (PARTITION BY station_name ORDER BY observed_at) AS next_seen,
       date_diff('minute', last_seen, next_seen) AS gap_minutes
FROM (SELECT DISTINCT station_name, observed_at FROM clean_readings)
QUALIFY gap_minutes > 180
