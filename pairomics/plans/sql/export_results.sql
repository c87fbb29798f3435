-- uses: finite_intensities, called_proteins
SELECT row_id, c.study_id, nullif(c.protein_id, '') AS protein_id, nullif(c.gene, '') AS gene,
       s1, s2, s3, r1, r2, r3, mean_s, mean_r, log2fc, p_value
FROM called_proteins c JOIN finite_intensities USING (row_id)
