-- The matched station's readings in the six hours before each fact's own.
-- uses: build_fact_table, clean_readings, first_readings
SELECT accident_key, count(e.weather_key)::INT AS reading_count,
       (count(*) FILTER (regexp_matches(lower(e.weather), 'rain|snow|drizzle')))::INT AS precipitation_count,
       min(e.temperature) AS min_temperature, max(e.temperature) AS max_temperature,
       (m.temperature <= 0 AND max(e.temperature) > 0) IS TRUE AS fresh_frost
FROM build_fact_table
JOIN clean_readings m USING (weather_key)
LEFT JOIN (SELECT *, unnest([observed_at::DATE, observed_at::DATE + 1]) AS served_day FROM first_readings) e
    ON e.station_name = m.station_name AND e.served_day = m.observed_at::DATE
   AND e.observed_at < m.observed_at AND e.observed_at >= m.observed_at - INTERVAL 360 MINUTE
GROUP BY accident_key, m.temperature
