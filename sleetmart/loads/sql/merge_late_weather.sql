-- The facts of a mart that received the sixth weather file after all else.
-- uses: clean_readings, candidate_readings
WITH rekeyed AS (
    SELECT weather_key, file_no = 6 AS is_late, row_number() OVER (ORDER BY file_no = 6, row_id) - 1 AS stored_key
    FROM clean_readings
    JOIN weather_readings USING (row_id)
), matched AS (
    SELECT accident_key, hour_key, location_key, first(stored_key ORDER BY km, stored_key) AS weather_key,
           first(stored_key ORDER BY km, stored_key) FILTER (NOT is_late) AS previous_weather_key
    FROM candidate_readings
    JOIN rekeyed USING (weather_key)
    GROUP BY accident_key, hour_key, location_key
)
SELECT *, CASE WHEN previous_weather_key IS NULL THEN 'inserted'
               WHEN previous_weather_key <> weather_key THEN 'updated'
               ELSE 'unchanged'
          END AS outcome
FROM matched
