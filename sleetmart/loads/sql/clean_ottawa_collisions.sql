-- Ottawa's reports at a known hour, with plain labels.
-- uses: timed_ottawa_collisions, stamped_hours
WITH rounded AS (
    SELECT *, hour(moment + INTERVAL 30 MINUTE)::INT AS adjusted_hour,
           [nullif(regexp_replace(replace(regexp_extract(label, '(?s)-(.*)', 1), '-', ' '),
                                  '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            FOR label IN [environment, light, surface_condition, traffic_control, collision_classification,
                          impact_type]] AS labels
    FROM timed_ottawa_collisions
)
SELECT row_id, hour_key, collision_date, strftime(moment, '%H:%M:%S') AS accident_time, adjusted_hour, location_text,
       longitude, latitude, labels[1] AS environment, labels[2] AS light, labels[3] AS surface_condition,
       labels[4] AS traffic_control, labels[5] AS collision_classification, labels[6] AS impact_type
FROM rounded
JOIN stamped_hours ON observed_at = collision_date + to_hours(adjusted_hour)
