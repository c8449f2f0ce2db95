-- The facts: each accident with the nearest reading of its hour.
-- uses: candidate_readings
SELECT * EXCLUDE (km)
FROM candidate_readings
QUALIFY row_number() OVER (PARTITION BY accident_key ORDER BY km, weather_key) = 1
