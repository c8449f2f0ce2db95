-- Unbroken runs of snowy hours.
-- uses: city_hour_series
WITH snowy AS (
    SELECT *, hour_at - to_hours(row_number() OVER (PARTITION BY city ORDER BY hour_at)) AS spell
    FROM city_hour_series
    WHERE weather ILIKE '%snow%'
)
SELECT city, min(hour_at) AS first_hour, max(hour_at) AS last_hour, count(*)::INT AS hour_count,
       sum(accident_count)::BIGINT AS accident_count, min(temperature) AS min_temperature
FROM snowy
GROUP BY city, spell
