-- uses: gene_mentions
SELECT study_id, gene, bool_or(hit) AS hit FROM gene_mentions GROUP BY ALL
