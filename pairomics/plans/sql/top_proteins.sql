-- uses: called_proteins
SELECT row_id, study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY abs(log2fc) DESC, row_id) AS rank,
       protein_id, coalesce(nullif(gene, ''), protein_id) AS row_label, log2fc, p_value
FROM called_proteins WHERE hit
QUALIFY rank <= 50
