-- uses: undirected_edges, significant_genes
WITH own AS (
    SELECT study_id, gene FROM significant_genes WHERE length(gene) > 1
), partners AS (
    SELECT study_id, partner AS gene, round(sum(score), 9) AS weight
    FROM own JOIN (SELECT unnest([node1, node2]) AS gene, unnest([node2, node1]) AS partner, score
                   FROM undirected_edges) USING (gene)
    GROUP BY study_id, partner
), widened AS (
    SELECT *, false AS added FROM own
    UNION ALL
    SELECT study_id, gene, true FROM partners ANTI JOIN own USING (study_id, gene)
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY weight DESC, gene) <= 50
)
SELECT a.study_id, node1, node2, score, a.added AS node1_added, b.added AS node2_added
FROM undirected_edges
JOIN widened a ON a.gene = node1
JOIN widened b ON b.gene = node2 AND b.study_id = a.study_id
