-- uses: term_tests
SELECT study_id, library, term, observed, term_size, p_value, p_adjusted, genes
FROM term_tests WHERE kind = 'custom'
