-- uses: read_interactions
SELECT response_id, least(r.node1, r.node2) AS node1, greatest(r.node1, r.node2) AS node2,
       arg_max(r.score, line_no) AS score
FROM read_interactions r WHERE r.score >= 0.7 GROUP BY ALL
