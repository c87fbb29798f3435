-- uses: explode_genes
WITH paired AS (
    SELECT row_id, [round(x, 9) FOR x IN [r1 - s1, r2 - s2, r3 - s3] IF isfinite(x)] AS d
    FROM protein_intensities
), effects AS (
    SELECT symbol AS gene, list_avg(d) AS y, list_var_samp(d) / len(d) AS v, 1 / v AS w
    FROM paired JOIN explode_genes USING (row_id) WHERE list_min(d) < list_max(d)
    QUALIFY row_number() OVER (PARTITION BY study_id, symbol ORDER BY len(d) DESC, row_id) = 1
), centred AS (
    SELECT *, sum(w * y) OVER (PARTITION BY gene) / sum(w) OVER (PARTITION BY gene) AS m
    FROM effects
), spread AS (
    SELECT gene, count(*) AS studies,
           greatest(0, (sum(w * (y - m) ^ 2) - studies + 1) / (sum(w) - sum(w * w) / sum(w))) AS tau2
    FROM centred GROUP BY gene HAVING studies > 1
), pooled AS (
    SELECT gene, studies, sum(y / (v + tau2)) / sum(1 / (v + tau2)) AS pooled_log2fc,
           1 / sqrt(sum(1 / (v + tau2))) AS std_error, tau2
    FROM effects JOIN spread USING (gene) GROUP BY gene, studies, tau2
), tested AS (
    -- The normal density, integrated from |z| over ten more deviations by Simpson's rule.
    SELECT pooled.*,
           sum(if(n % 2 = 1, 4, if(n = 0, 1, 2))
               * exp(-0.5 * (abs(pooled_log2fc / std_error) + n / 100) ^ 2))
           / 300 * sqrt(2 / pi()) AS p_value
    FROM pooled, range(1000) steps(n) GROUP BY ALL
), scaled AS (
    SELECT *, p_value * count(*) OVER () / row_number() OVER (ORDER BY p_value) AS q FROM tested
)
SELECT * EXCLUDE (q), min(q) OVER (ORDER BY p_value DESC) AS p_adjusted FROM scaled
