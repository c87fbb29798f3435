-- uses: revision_merge, tested_versions
SELECT row_id, study_id,
       row_number() OVER (PARTITION BY study_id ORDER BY log2fc DESC, row_id) AS rank,
       protein_id, log2fc, p_value
FROM tested_versions t
SEMI JOIN revision_merge m
    ON m.row_id = t.row_id AND m.revision_id IS NOT DISTINCT FROM t.revision_id
WHERE category != 'Nonsignificant'
