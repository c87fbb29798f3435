-- uses: measured_genes
SELECT study_id, gene FROM measured_genes WHERE NOT hit AND length(gene) > 1
