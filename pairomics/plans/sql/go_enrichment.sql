-- uses: term_tests
SELECT study_id, organism, term, overlap_text, observed, term_size, p_value, p_adjusted, odds_ratio,
       -log10(greatest(p_adjusted, 1e-10)) AS neg_log10_padj,
       round(p_adjusted, 9) < 0.05 AS significant, genes
FROM term_tests WHERE kind = 'significant' AND library = 'go_bp'
