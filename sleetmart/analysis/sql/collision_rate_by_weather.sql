-- Accidents per hour of each weather term.
-- uses: city_hour_series
WITH observed AS (
    SELECT *, avg(accident_count) OVER (PARTITION BY city) AS city_rate
    FROM city_hour_series
    WHERE weather_key IS NOT NULL
), terms AS (
    SELECT DISTINCT city, hour_key, accident_count AS accidents, city_rate, lower(trim(term, ' ')) AS weather_term
    FROM (SELECT *, unnest(split(weather, ',')) AS term FROM observed)
)
SELECT city, weather_term, count(*) AS hour_count, sum(accidents)::BIGINT AS accident_count,
       avg(accidents) AS accidents_per_hour, avg(accidents) / nullif(min(city_rate), 0) AS relative_rate
FROM terms
WHERE weather_term <> ''
GROUP BY city, weather_term
