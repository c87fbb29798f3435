-- uses: term_tests
SELECT study_id, name AS direction, organism, term, observed, term_size, p_value, p_adjusted
FROM term_tests WHERE kind = 'direction'
