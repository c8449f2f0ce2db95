-- Each station's first reading of every full hour, and the hours of gaps of up to three hours on a straight line.
-- uses: clean_readings
WITH firsts AS (
    SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY observed_at) AS place
    FROM (
        SELECT * FROM clean_readings WHERE minute(observed_at) = 0
        QUALIFY weather_key = min(weather_key) OVER (PARTITION BY station_name, observed_at)
    )
), gaps AS (
    SELECT a, b, step, step / date_diff('hour', a.observed_at, b.observed_at) AS share
    FROM firsts a
    JOIN firsts b ON b.station_name = a.station_name AND b.place = a.place + 1, (VALUES (1), (2)) steps(step)
    WHERE date_diff('hour', a.observed_at, b.observed_at) BETWEEN step + 1 AND 3
)
SELECT station_name, observed_at AS hour_at, false AS filled, weather_key, temperature, dew_point, relative_humidity,
       weather
FROM firsts
UNION ALL
SELECT a.station_name, a.observed_at + to_hours(step), true, a.weather_key,
       a.temperature + share * (b.temperature - a.temperature), a.dew_point + share * (b.dew_point - a.dew_point),
       a.relative_humidity + share * (b.relative_humidity - a.relative_humidity), a.weather
FROM gaps
