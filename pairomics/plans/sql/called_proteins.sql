-- uses: tested_versions
SELECT * EXCLUDE (revision_id), category != 'Nonsignificant' AS hit
FROM tested_versions WHERE revision_id IS NULL
