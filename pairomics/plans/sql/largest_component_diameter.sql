-- uses: network_reach, interaction_network
SELECT r.study_id, component, component_size AS nodes, count(node1) AS edges,
       max(eccentricity) AS diameter
FROM network_reach r LEFT JOIN interaction_network e ON e.study_id = r.study_id AND node1 = node
GROUP BY r.study_id, component, component_size
QUALIFY row_number() OVER (PARTITION BY r.study_id ORDER BY component_size DESC, component) = 1
