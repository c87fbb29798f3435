-- uses: sequence_cohorts, gene_motifs
WITH totals AS (
    SELECT study_id, motif, cohort, sum(hits)::BIGINT AS c, count(*) AS p, avg(density) AS d
    FROM sequence_cohorts JOIN gene_motifs USING (gene) GROUP BY ALL
), scored AS (
    SELECT study_id, motif, s.c AS sig_count, s.p AS sig_proteins, s.d AS sig_density,
           b.c AS bg_count, b.p AS bg_proteins, b.d AS bg_density,
           if(b.c > 0, (s.c / (s.p - s.c + 1e-6)) / (b.c / (b.p - b.c + 1e-6)), NULL) AS odds_ratio,
           1 - exp(-s.c * b.p / (s.p * b.c + 1e-6)) AS p_value,
           if(p_value = 0, 'Infinity'::DOUBLE, -log10(p_value)) AS neg_log10_p
    FROM totals s JOIN totals b USING (study_id, motif)
    WHERE s.cohort = 'foreground' AND b.cohort = 'background'
)
SELECT study_id, motif, row_number() OVER (PARTITION BY study_id ORDER BY p_value, motif) AS rank,
       * EXCLUDE (study_id, motif)
FROM scored
