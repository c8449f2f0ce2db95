-- The complete readings of the priority stations.
-- uses: stamped_readings, priority_stations
SELECT * EXCLUDE (observed_at)
FROM stamped_readings
WHERE station_name IN (SELECT station_name FROM priority_stations)
  AND temperature IS NOT NULL AND dew_point IS NOT NULL AND relative_humidity IS NOT NULL AND weather IS NOT NULL
