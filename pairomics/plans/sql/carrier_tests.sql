-- Fisher's test of motif carriers, for the built-in, the scanner's and the curated motifs.
-- uses: sequence_cohorts, gene_motifs, read_scanner_hits, newest_sequences
WITH sized AS (
    SELECT *, cohort = 'foreground' AS hit, count(*) FILTER (hit) OVER study AS n,
           count(*) OVER study AS total
    FROM sequence_cohorts WINDOW study AS (PARTITION BY study_id)
), curated AS (
    SELECT *, unnest((SELECT list(m) FROM motif_library m), recursive := true) FROM newest_sequences
), found AS (
    SELECT 'built_in' AS source, gene, motif, hits FROM gene_motifs
    UNION ALL SELECT 'scanner', gene, motif, hits FROM read_scanner_hits
    UNION ALL SELECT 'curated', gene, motif, 1 FROM curated WHERE regexp_matches(residues, regex)
), counted AS (
    SELECT source, study_id, motif, n, total,
           count(*) FILTER (hit AND hits > 0) AS k, count(*) FILTER (hits > 0) AS marked
    FROM sized JOIN found USING (gene)
    WHERE n > 0 AND n < total GROUP BY ALL HAVING source = 'built_in' OR k > 0
), tested AS (
    SELECT *, least(1, list_sum([
               exp(lgamma(marked + 1) - lgamma(i + 1) - lgamma(marked - i + 1)
                   + lgamma(total - marked + 1) - lgamma(n - i + 1)
                   - lgamma(total - marked - n + i + 1)
                   - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))
               FOR i IN generate_series(k, least(marked, n))])) AS p_value
    FROM counted
), scaled AS (
    SELECT *, p_value * count(*) OVER tests / row_number() OVER (tests ORDER BY p_value) AS q
    FROM tested WINDOW tests AS (PARTITION BY source, study_id)
)
SELECT source, study_id, motif, k AS sig_carriers, n AS sig_proteins, marked - k AS bg_carriers,
       total - n AS bg_proteins, p_value,
       min(q) OVER (PARTITION BY source, study_id ORDER BY p_value DESC) AS p_adjusted
FROM scaled
