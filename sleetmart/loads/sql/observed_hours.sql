-- The mart's hours as they are staged.
-- uses: stamped_hours
SELECT * EXCLUDE (observed_at) FROM stamped_hours
