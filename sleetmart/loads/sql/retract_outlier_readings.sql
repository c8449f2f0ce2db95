-- The facts of a mart from which the temperature outliers and their resends were withdrawn.
-- uses: temperature_outliers, clean_readings, candidate_readings
WITH withdrawn AS (
    SELECT weather_key FROM clean_readings SEMI JOIN temperature_outliers USING (station_name, hour_key, temperature)
), matched AS (
    SELECT accident_key, hour_key, location_key,
           first(c.weather_key ORDER BY km, c.weather_key) FILTER (w.weather_key IS NULL) AS weather_key,
           first(c.weather_key ORDER BY km, c.weather_key) AS previous_weather_key
    FROM candidate_readings c
    LEFT JOIN withdrawn w ON w.weather_key = c.weather_key
    GROUP BY accident_key, hour_key, location_key
)
SELECT m.*, station_name, temperature FROM matched m JOIN clean_readings USING (weather_key)
