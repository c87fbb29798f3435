-- uses: interaction_network, node_degree, gene_motifs, motif_catalog
WITH asked AS (
    SELECT study_id, node AS gene,
           unnest((SELECT list(motif) FROM motif_catalog WHERE built_in)) AS motif
    FROM node_degree
), nodes AS (
    SELECT study_id, gene, motif, coalesce(hits > 0, false) AS carries
    FROM asked LEFT JOIN gene_motifs USING (gene, motif)
), linked AS (
    SELECT e.study_id, a.motif, count(*) FILTER (a.carries != b.carries) AS edges_one,
           count(*) FILTER (a.carries AND b.carries) AS edges_both
    FROM interaction_network e
    JOIN nodes a ON a.study_id = e.study_id AND a.gene = node1
    JOIN nodes b ON b.study_id = e.study_id AND b.gene = node2 AND b.motif = a.motif
    GROUP BY ALL
)
SELECT study_id, motif, motif_role, count(*) FILTER (carries) AS carriers, edges_one, edges_both
FROM nodes JOIN linked USING (study_id, motif) JOIN motif_catalog USING (motif) GROUP BY ALL
