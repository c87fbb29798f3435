-- uses: interaction_network
SELECT study_id, node, count(*) AS degree,
       coalesce(degree / nullif(count(*) OVER (PARTITION BY study_id) - 1, 0), 1) AS centrality
FROM (SELECT study_id, unnest([node1, node2]) AS node FROM interaction_network)
GROUP BY study_id, node
