-- uses: hub_proteins, significant_genes, pathway_enrichment, term_members, gene_motifs
WITH pathways AS (
    SELECT study_id, gene, organism, term, p_adjusted
    FROM pathway_enrichment JOIN term_members USING (organism, term) WHERE library = 'pathway'
    QUALIFY rank = min(rank) OVER (PARTITION BY study_id, gene)
), sites AS (
    SELECT gene, sum(hits)::BIGINT AS kinase_sites
    FROM gene_motifs WHERE motif_role = 'Kinase' GROUP BY gene
)
SELECT study_id, node, rank, degree, min_log2fc AS log2fc, organism, term, p_adjusted, kinase_sites
FROM (SELECT *, node AS gene FROM hub_proteins)
JOIN significant_genes USING (study_id, gene)
LEFT JOIN pathways USING (study_id, gene)
LEFT JOIN sites USING (gene)
