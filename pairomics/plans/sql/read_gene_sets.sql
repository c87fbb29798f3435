WITH trimmed AS (
    SELECT library, [regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                     FOR f IN string_split(line_text, chr(9))] AS fields
    FROM gmt_lines
)
SELECT DISTINCT *
FROM (SELECT library, fields[1] AS term, upper(unnest(fields[3:])) AS gene FROM trimmed)
WHERE term != '' AND gene != ''
