-- uses: carrier_tests
SELECT study_id, motif, motif_role, t.* EXCLUDE (source, study_id, motif)
FROM carrier_tests t LEFT JOIN motif_library USING (motif) WHERE source = 'curated'
