-- uses: go_enrichment
SELECT study_id, organism, term,
       row_number() OVER (
           PARTITION BY study_id
           ORDER BY printf('%.8e', p_adjusted)::DOUBLE, printf('%.8e', p_value)::DOUBLE,
                    organism, term) AS rank,
       observed, term_size, p_adjusted, neg_log10_padj
FROM go_enrichment QUALIFY rank <= 20
