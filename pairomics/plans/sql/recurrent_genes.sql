-- uses: gene_mentions
SELECT gene, count(DISTINCT study_id) AS studies_measured,
       count(DISTINCT study_id) FILTER (hit) AS studies_significant,
       count(DISTINCT study_id) FILTER (hit AND log2fc > 0) AS studies_up,
       count(DISTINCT study_id) FILTER (hit AND log2fc < 0) AS studies_down,
       avg(log2fc) FILTER (hit) AS mean_log2fc
FROM gene_mentions GROUP BY gene HAVING bool_or(hit)
