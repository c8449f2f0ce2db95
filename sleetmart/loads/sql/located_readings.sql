-- Clean readings with the point of the first priority station of their name.
-- uses: clean_readings, priority_stations
SELECT r.*, s.latitude, s.longitude
FROM clean_readings r
JOIN (SELECT * FROM priority_stations QUALIFY row_id = min(row_id) OVER (PARTITION BY station_name)) s
    USING (station_name)
