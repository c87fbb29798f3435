-- uses: motif_enrichment_scores, motif_catalog
SELECT study_id, motif, regex, motif_role, p_value
FROM motif_enrichment_scores JOIN motif_catalog USING (motif) WHERE rank = 1
