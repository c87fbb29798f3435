-- uses: confident_reports
SELECT node1, node2, arg_max(score, interaction_id) AS score, max(interaction_id) AS interaction_id,
       count(*) AS reports, min(reported_at)::DATE AS first_reported_on
FROM confident_reports GROUP BY ALL
