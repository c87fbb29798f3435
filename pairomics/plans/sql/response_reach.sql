-- What a breadth-first search from every node of every response's network finds.
-- uses: response_edges
WITH RECURSIVE links AS (
    SELECT response_id, unnest([node1, node2]) AS node, unnest([node2, node1]) AS neighbor
    FROM response_edges
), paths(response_id, origin, node, hops) USING KEY (response_id, origin, node) AS (
    SELECT DISTINCT response_id, node, node, 0::BIGINT FROM links
    UNION ALL
    SELECT * FROM (SELECT DISTINCT response_id, origin, neighbor AS node, hops + 1
                   FROM paths JOIN links USING (response_id, node))
    ANTI JOIN recurring.paths USING (response_id, origin, node)
)
SELECT response_id, origin AS node, min(paths.node) AS component, count(*) AS component_size,
       max(hops) AS eccentricity
FROM paths GROUP BY response_id, origin
