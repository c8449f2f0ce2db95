-- The required cells of each good line of an accepted file, read as text, as decimal numbers and as integers.
-- uses: delivered_cells, delivered_files
WITH chosen AS (
    SELECT file_name, f.file_kind, file_group, line_no, [cells[place] FOR place IN positions] AS needed
    FROM delivered_cells
    JOIN delivered_files f USING (file_name)
    WHERE missing_headers = 0 AND line_no > header_line AND len(cells) = len(header) AND NOT is_unclosed
)
SELECT file_name, file_kind, file_group, line_no,
       [if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, cell)
        FOR cell IN needed] AS texts,
       [if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+) *'), try_cast(cell AS DOUBLE), NULL)
        FOR cell IN needed] AS numbers,
       [if(regexp_full_match(cell, ' *[+-]?\d+ *'), try_cast(cell AS INT), NULL) FOR cell IN needed] AS integers
FROM chosen
