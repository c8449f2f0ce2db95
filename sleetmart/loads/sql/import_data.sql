-- The joined star.
-- uses: build_fact_table, import_hours, import_locations, import_accidents, import_weather
SELECT f.*, h.* EXCLUDE (hour_key), l.street_name_highway, l.intersection_1, l.intersection_2, l.longitude,
       l.latitude, l.neighbourhood, l.city, a.accident_time, a.environment, a.road_surface, a.traffic_control,
       a.visibility, a.impact_type, w.station_name, w.longitude AS station_longitude, w.latitude AS station_latitude,
       w.temperature, w.visibility AS visibility_km, w.wind_speed, w.wind_chill, w.wind_direction, w.pressure,
       w.relative_humidity, w.humidex, w.weather
FROM build_fact_table f
JOIN import_hours h ON h.hour_key = f.hour_key
JOIN import_locations l ON l.location_key = f.location_key
JOIN import_accidents a ON a.accident_key = f.accident_key
JOIN import_weather w ON w.weather_key = f.weather_key
