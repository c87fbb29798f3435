-- uses: called_proteins
SELECT row_id, study_id, mean_s, mean_r,
       CASE WHEN round(mean_s, 9) != 0 AND round(mean_r, 9) != 0
            THEN log2(least(greatest(mean_s / mean_r, 1e-10), 1e10)) END AS log2_ratio
FROM called_proteins
