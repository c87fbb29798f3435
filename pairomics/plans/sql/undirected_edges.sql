-- uses: confident_reports
SELECT node1, node2, arg_max(score, interaction_id) AS score FROM confident_reports GROUP BY ALL
