-- The two cities and their centres.
SELECT city, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM (VALUES ('Ottawa', 45.41117, -75.69812), ('Toronto', 43.5232, -79.3832)) AS centres (city, latitude, longitude)
