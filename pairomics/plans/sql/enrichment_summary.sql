-- uses: term_tests, significant_genes
WITH asked AS (
    SELECT DISTINCT study_id, unnest(['pathway', 'go_bp']) AS library FROM protein_intensities
)
SELECT study_id, library,
       (SELECT count(*) FROM significant_genes g
        WHERE g.study_id = asked.study_id AND (asked.library = 'pathway' OR length(gene) > 1))
           AS query_genes,
       count(term) AS terms, count(*) FILTER (round(p_adjusted, 9) < 0.05) AS significant_terms
FROM asked LEFT JOIN (FROM term_tests WHERE kind = 'significant') USING (study_id, library)
GROUP BY study_id, library
