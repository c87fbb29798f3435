-- uses: welch_ttest, called_proteins
SELECT row_id, c.study_id, protein_id, gene,
       CASE WHEN round(mean_s, 9) * round(mean_r, 9) > 0 THEN log2(mean_s / mean_r) END
           AS log2_ratio,
       w.p_value
FROM called_proteins c JOIN welch_ttest w USING (row_id)
WHERE w.p_value < 0.1 AND abs(log2_ratio) >= 0.58
