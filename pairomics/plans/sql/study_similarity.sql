-- uses: gene_mentions
WITH changes AS (
    SELECT study_id, gene, avg(log2fc) AS change, bool_or(hit) AS hit
    FROM gene_mentions WHERE log2fc IS NOT NULL GROUP BY ALL
)
SELECT a.study_id AS study_a, b.study_id AS study_b, count(*) AS shared_genes,
       if(least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-6,
          corr(a.change, b.change), NULL) AS correlation,
       count(*) FILTER (a.hit AND b.hit) AS shared_hits
FROM changes a JOIN changes b ON a.gene = b.gene AND a.study_id < b.study_id
GROUP BY ALL HAVING shared_genes > 10
