-- uses: term_tests
SELECT study_id, organism, term, observed, term_size
FROM term_tests WHERE kind = 'significant' AND library = 'pathway'
