-- uses: term_tests
SELECT study_id AS upload_id, organism, term,
       row_number() OVER (PARTITION BY study_id ORDER BY p_order, organism, term) AS rank,
       observed, term_size, p_value, p_adjusted
FROM term_tests WHERE kind = 'upload'
QUALIFY rank <= 20
