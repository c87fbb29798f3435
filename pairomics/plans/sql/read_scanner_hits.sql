WITH trimmed AS (
    SELECT [regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            FOR f IN string_split(line_text, chr(9))] AS fields
    FROM scanner_lines WHERE NOT starts_with(line_text, '#')
), found AS (
    SELECT DISTINCT upper(fields[2]) AS gene, fields[1] AS motif,
           try_cast(fields[3] AS BIGINT) - 1 AS place
    FROM trimmed WHERE regexp_full_match(fields[3], '[0-9]{1,9}')
)
SELECT gene, motif, count(*) AS hits, string_agg(place, ';' ORDER BY place) AS positions
FROM found WHERE gene != '' AND motif != '' AND place >= 0 GROUP BY ALL
