-- What a breadth-first search from every node of every study's network finds.
-- uses: interaction_network
WITH RECURSIVE links AS (
    SELECT study_id, unnest([node1, node2]) AS node, unnest([node2, node1]) AS neighbor
    FROM interaction_network
), paths(study_id, origin, node, hops) USING KEY (study_id, origin, node) AS (
    SELECT DISTINCT study_id, node, node, 0::BIGINT FROM links
    UNION ALL
    SELECT * FROM (SELECT DISTINCT study_id, origin, neighbor AS node, hops + 1
                   FROM paths JOIN links USING (study_id, node))
    ANTI JOIN recurring.paths USING (study_id, origin, node)
)
SELECT study_id, origin AS node, min(paths.node) AS component, count(*) AS component_size,
       max(hops) AS eccentricity
FROM paths GROUP BY study_id, origin
