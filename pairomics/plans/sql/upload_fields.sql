-- The filled lines of the uploaded files, split into fields. The one at place 1 is the header.
WITH unmarked AS (
    SELECT upload_id, line_no,
           regexp_replace(if(line_no = min(line_no) OVER (PARTITION BY upload_id),
                             regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                          '\r$', '') AS text
    FROM upload_lines
)
SELECT upload_id, line_no, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS place,
       len(string_split(text, '"')) % 2 = 0 AS unclosed,
       [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
       [regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR f IN fields] AS trimmed
FROM unmarked WHERE regexp_matches(text, '[^\pZ\t-\r\x85]')
