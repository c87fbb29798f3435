-- uses: term_tests
SELECT organism, term, count(*) AS studies_tested,
       count(*) FILTER (round(p_adjusted, 9) < 0.05) AS studies_enriched,
       min(p_adjusted) AS min_p_adjusted,
       len(list_distinct(flatten(list(string_split(genes, ';'))))) AS genes_hit
FROM term_tests WHERE kind = 'significant' AND library = 'pathway' GROUP BY ALL
