-- The delivered Ottawa reports in source order.
-- uses: read_ottawa_files
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * FROM read_ottawa_files
