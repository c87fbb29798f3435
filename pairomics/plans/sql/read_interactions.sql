WITH bodies AS (
    SELECT response_id,
           string_split(regexp_replace(body, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                        chr(10)) AS texts
    FROM interaction_responses WHERE status_code = 200
), split AS (
    SELECT response_id, generate_subscripts(texts, 1) AS line_no,
           string_split(unnest(texts), chr(9)) AS raw
    FROM bodies
), trimmed AS (
    SELECT *, [regexp_replace(f, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
               FOR f IN raw] AS fields
    FROM split
)
SELECT response_id, line_no, upper(fields[3]) AS node1, upper(fields[4]) AS node2,
       try_cast(fields[-1] AS DOUBLE) AS score
FROM trimmed
WHERE line_no > 1 AND len(fields) >= 11 AND node1 != '' AND node2 != '' AND isfinite(score)
  AND regexp_full_match(fields[-1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
