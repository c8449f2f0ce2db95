-- Temperature and humidity from the three nearest stations, weighted by inverse squared distance.
-- uses: candidate_readings, first_readings
WITH taken AS (
    SELECT accident_key, km, 1 / greatest(km, 0.1) ** 2 AS weight, temperature, relative_humidity
    FROM candidate_readings
    JOIN first_readings USING (weather_key)
    WHERE km IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY km, weather_key) <= 3
)
SELECT accident_key, count(*)::INT AS station_count, max(km) AS farthest_km,
       sum(weight * temperature) / sum(weight) AS temperature,
       sum(weight * relative_humidity) / sum(weight) AS relative_humidity
FROM taken
GROUP BY accident_key
