-- uses: expanded_network, significant_genes
SELECT study_id, gene AS node, left(gene, 10) AS short_label, coalesce(min_log2fc, 0) AS log2fc,
       (log2fc + 3) / 6 AS color_value
FROM (SELECT DISTINCT study_id, unnest([node1, node2]) AS gene FROM expanded_network)
LEFT JOIN significant_genes USING (study_id, gene)
