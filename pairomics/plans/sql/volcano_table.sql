-- uses: called_proteins
SELECT row_id, study_id, protein_id, log2fc,
       if(p_value = 0, 'Infinity'::DOUBLE, -log10(p_value)) AS neg_log10_p, category
FROM called_proteins
