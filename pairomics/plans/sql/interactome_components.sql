-- Every node takes the smallest label among its neighbours until none changes.
-- uses: undirected_edges
WITH RECURSIVE links AS (
    SELECT unnest([node1, node2]) AS node, unnest([node2, node1]) AS neighbor FROM undirected_edges
), labels(node, component) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT neighbor, min(labels.component)
    FROM labels JOIN links USING (node) JOIN recurring.labels known ON known.node = neighbor
    WHERE labels.component < known.component GROUP BY neighbor
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size, count(*) AS degree
FROM labels JOIN links USING (node) GROUP BY node, component
