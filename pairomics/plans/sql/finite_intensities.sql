-- The protein lines, with NaN and infinite cells as null.
SELECT row_id, study_id, protein_id, gene, quantified_at,
       if(isfinite(s1), s1, NULL) AS s1, if(isfinite(s2), s2, NULL) AS s2,
       if(isfinite(s3), s3, NULL) AS s3, if(isfinite(r1), r1, NULL) AS r1,
       if(isfinite(r2), r2, NULL) AS r2, if(isfinite(r3), r3, NULL) AS r3
FROM protein_intensities
