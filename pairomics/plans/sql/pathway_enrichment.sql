-- uses: term_tests
SELECT study_id, organism, term,
       row_number() OVER (PARTITION BY study_id ORDER BY p_order, organism, term) AS rank,
       overlap_text, observed, term_size, p_value, p_adjusted, odds_ratio,
       if(p_value = 0, 'Infinity'::DOUBLE, -ln(p_value) * odds_ratio) AS combined_score,
       if(p_adjusted = 0, 'Infinity'::DOUBLE, -log10(p_adjusted)) AS neg_log10_padj, genes
FROM term_tests WHERE kind = 'significant' AND library = 'pathway'
QUALIFY rank <= 20
