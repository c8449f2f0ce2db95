-- Per file, its missing headers and its good, bad and blank lines.
-- uses: delivered_cells, delivered_files
WITH judged AS (
    SELECT f.file_name, f.file_kind, missing_headers,
           CASE WHEN line_no <= header_line THEN NULL
                WHEN is_blank THEN 'blank'
                WHEN len(cells) = len(header) AND NOT is_unclosed THEN 'good'
                ELSE 'bad'
           END AS verdict
    FROM delivered_cells
    JOIN delivered_files f USING (file_name)
)
SELECT file_name, file_kind, missing_headers, missing_headers = 0 AS accepted,
       count(*) FILTER (verdict = 'good') AS good_lines, count(*) FILTER (verdict = 'bad') AS bad_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines
FROM judged
GROUP BY ALL
