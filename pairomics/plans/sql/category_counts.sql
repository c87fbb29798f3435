-- uses: called_proteins
SELECT study_id, category, count(*) AS proteins FROM called_proteins GROUP BY ALL
