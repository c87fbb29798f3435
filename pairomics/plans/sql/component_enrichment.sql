-- uses: term_tests, network_components
SELECT t.study_id, component, component_size, organism, term, observed, term_size, p_value
FROM term_tests t JOIN network_components c ON t.study_id = c.study_id AND name = node
WHERE kind = 'component'
QUALIFY row_number() OVER (PARTITION BY t.study_id, name ORDER BY p_order, organism, term) = 1
