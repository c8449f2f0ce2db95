-- Each delivered file with its header, and where its required headers stand in that.
-- uses: delivered_cells
WITH required (file_kind, headers) AS (
    VALUES ('stations', ['Name', 'Province', 'Latitude (Decimal Degrees)', 'Longitude (Decimal Degrees)',
                         'Elevation (m)']),
           ('weather', ['X.Date.Time', 'Year', 'Month', 'Day', 'Time', 'Temp...C.', 'Dew.Point.Temp...C.',
                        'Rel.Hum....', 'Wind.Dir..10s.deg.', 'Wind.Spd..km.h.', 'Visibility..km.', 'Stn.Press..kPa.',
                        'Hmdx', 'Wind.Chill', 'Weather.', 'X.U.FEFF..Station.Name.', 'X.Province.']),
           ('ottawa', ['LOCATION', 'LONGITUDE', 'LATITUDE', 'DATE', 'TIME', 'ENVIRONMENT', 'LIGHT',
                       'SURFACE_CONDITION', 'TRAFFIC_CONTROL', 'COLLISION_CLASSIFICATION', 'IMPACT_TYPE']),
           ('toronto', ['DATE', 'TIME', 'Hour', 'STREET1', 'STREET2', 'LATITUDE', 'LONGITUDE', 'LOCCOORD', 'TRAFFCTL',
                        'VISIBILITY', 'LIGHT', 'RDSFCOND', 'IMPACTYPE', 'ACCLASS', 'Hood_Name'])
), files AS (
    SELECT file_name, file_kind, any_value(cells) FILTER (line_no = header_line) AS header
    FROM delivered_cells
    GROUP BY ALL
)
SELECT file_name, file_kind, header, [list_position(header, name) FOR name IN headers] AS positions,
       (len(positions) - list_count(positions))::INT AS missing_headers
FROM files
JOIN required USING (file_kind)
