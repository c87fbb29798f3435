-- uses: term_tests
SELECT study_id, library, organism, term, observed, term_size, p_value, p_adjusted, odds_ratio
FROM term_tests
WHERE kind = 'significant' AND library IN ('go_bp', 'go_mf', 'go_cc')
  AND round(p_adjusted, 9) < 0.05
