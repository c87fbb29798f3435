-- uses: called_proteins
SELECT row_id, study_id, protein_id, gene, log2fc, p_value, category FROM called_proteins WHERE hit
