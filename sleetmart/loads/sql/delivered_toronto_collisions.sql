-- The delivered Toronto reports in source order.
-- uses: read_toronto_files
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * FROM read_toronto_files
