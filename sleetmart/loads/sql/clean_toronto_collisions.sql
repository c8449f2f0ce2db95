-- Toronto's reports at a known hour.
-- uses: dated_toronto_collisions, stamped_hours
SELECT t.row_id, h.hour_key, t.* EXCLUDE (row_id)
FROM dated_toronto_collisions t
JOIN stamped_hours h ON h.observed_at::DATE = t.collision_date AND h.obs_time = printf('%02d:00', t.collision_hour)
