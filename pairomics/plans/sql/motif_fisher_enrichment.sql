-- uses: carrier_tests, motif_catalog
SELECT study_id, motif, motif_role, t.* EXCLUDE (source, study_id, motif)
FROM carrier_tests t JOIN motif_catalog USING (motif) WHERE source = 'built_in'
