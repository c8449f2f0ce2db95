-- Every delivered line cut into unquoted cells. A line with an odd number of quotes leaves one unclosed.
WITH bare AS (
    SELECT *, if(file_kind = 'stations', 4, 1) AS header_line,
           regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS line
    FROM file_lines
)
SELECT file_name, file_kind, file_group, line_no, header_line, line = '' AS is_blank,
       len(regexp_extract_all(line, '"')) % 2 = 1 AS is_unclosed,
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM bare
