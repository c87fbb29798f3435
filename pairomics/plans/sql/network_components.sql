-- uses: network_reach
SELECT study_id, node, component, component_size FROM network_reach
