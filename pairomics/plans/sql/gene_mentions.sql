-- Each protein line with each distinct symbol that it names.
-- uses: explode_genes, called_proteins
SELECT DISTINCT row_id, study_id, symbol AS gene, log2fc, hit
FROM explode_genes JOIN called_proteins USING (row_id, study_id)
