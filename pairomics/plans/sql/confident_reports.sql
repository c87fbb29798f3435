WITH cleaned AS (
    SELECT *, upper(regexp_replace(node1, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS a,
              upper(regexp_replace(node2, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS b
    FROM interactions
)
SELECT DISTINCT interaction_id, least(a, b) AS node1, greatest(a, b) AS node2, score, reported_at
FROM cleaned WHERE a != '' AND b != '' AND isfinite(score) AND score >= 0.7
