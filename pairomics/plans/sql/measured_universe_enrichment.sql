-- uses: term_tests
SELECT study_id, organism, term, universe_size, query_size, term_size, observed, p_value, p_adjusted
FROM term_tests WHERE kind = 'measured'
