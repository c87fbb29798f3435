-- uses: latest_revisions, tested_versions, called_proteins
SELECT row_id, revision_id, t.study_id, if(withdrawn, NULL, t.log2fc) AS log2fc,
       if(withdrawn, NULL, t.p_value) AS p_value,
       if(withdrawn, 'Withdrawn', t.category) AS category, c.category AS original_category
FROM latest_revisions JOIN tested_versions t USING (row_id, revision_id)
LEFT JOIN called_proteins c USING (row_id)
