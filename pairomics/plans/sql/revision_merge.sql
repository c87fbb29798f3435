-- uses: latest_revisions
SELECT row_id, study_id, protein_id, gene,
       if(isfinite(s1), s1, NULL) AS s1, if(isfinite(s2), s2, NULL) AS s2,
       if(isfinite(s3), s3, NULL) AS s3, if(isfinite(r1), r1, NULL) AS r1,
       if(isfinite(r2), r2, NULL) AS r2, if(isfinite(r3), r3, NULL) AS r3, revision_id
FROM (SELECT * FROM protein_intensities ANTI JOIN latest_revisions USING (row_id)
      UNION ALL BY NAME
      SELECT * FROM latest_revisions WHERE NOT withdrawn)
