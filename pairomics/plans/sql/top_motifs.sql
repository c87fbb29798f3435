-- uses: motif_enrichment_scores
SELECT * FROM (
    SELECT study_id, motif,
           row_number() OVER (PARTITION BY study_id ORDER BY p_value, motif) AS rank,
           sig_count, odds_ratio, neg_log10_p
    FROM motif_enrichment_scores WHERE odds_ratio > 1)
WHERE rank <= 15
