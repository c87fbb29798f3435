-- uses: gene_mentions
SELECT study_id, gene, count(*) AS proteins, min(log2fc) AS min_log2fc
FROM gene_mentions WHERE hit GROUP BY ALL
