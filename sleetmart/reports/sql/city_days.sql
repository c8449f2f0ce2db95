-- Each city's number of facts on each of the mart's dates.
-- uses: import_data, import_hours, city_centres
SELECT c.city, d.date, d.weekend, d.holiday_name, count(f.accident_key) AS accident_count
FROM (SELECT DISTINCT date, weekend, holiday_name FROM import_hours) d
CROSS JOIN city_centres c
LEFT JOIN import_data f ON f.city = c.city AND f.date = d.date
GROUP BY ALL
