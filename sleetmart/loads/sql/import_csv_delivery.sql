-- The joined star, with the delivered rows in place of the raw tables.
-- uses: delivered_stations as station_inventory, delivered_readings as weather_readings
-- uses: delivered_ottawa_collisions as ottawa_collisions, delivered_toronto_collisions as toronto_collisions
-- uses: import_data
SELECT * FROM import_data
