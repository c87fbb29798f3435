-- uses: gene_motifs, significant_genes
PIVOT (
    SELECT study_id, gene, sequence_length, replace(lower(motif), '/', '_') AS prefix,
           hits, density, positions
    FROM significant_genes JOIN gene_motifs USING (gene) WHERE length(gene) > 1)
ON prefix IN ('pka', 'pkc', 'cdk', 'mapk', 'ck1', 'atm_atr', 'dub', 'uba', 'sumo', 'kac',
              'sh3', 'sh2', 'ww')
USING max(hits) AS count, max(density) AS density, max(positions) AS positions
GROUP BY study_id, gene, sequence_length
