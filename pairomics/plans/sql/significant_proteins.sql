-- uses: called_proteins
SELECT row_id, study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY log2fc DESC, row_id) AS rank,
       protein_id, gene, mean_s, mean_r, log2fc, p_value
FROM called_proteins WHERE hit
