-- Each listed name with the point of its first gazetteer entry.
SELECT n.row_id, n.place_name, if(isnan(g.latitude), NULL, g.latitude) AS latitude,
       if(isnan(g.longitude), NULL, g.longitude) AS longitude
FROM neighbourhood_names n
LEFT JOIN gazetteer g USING (place_name)
QUALIFY row_number() OVER (PARTITION BY n.row_id ORDER BY g.row_id) = 1
