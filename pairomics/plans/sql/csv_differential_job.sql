-- The t tail is an incomplete beta ratio, taken from its power series on the side below one half.
-- uses: read_expression_files
WITH pairs AS (
    SELECT upload_id, line_no, protein_id, gene, replicate,
           max(intensity) FILTER (cohort = 'control') AS s,
           max(intensity) FILTER (cohort = 'case') AS r, round(r - s, 9) AS d
    FROM read_expression_files GROUP BY upload_id, line_no, protein_id, gene, replicate
), statistic AS (
    SELECT upload_id, line_no, protein_id, gene, avg(s) AS mean_s, avg(r) AS mean_r,
           if(count(d) > 1, count(d) - 1, NULL) AS dof,
           CASE WHEN min(d) < max(d) THEN avg(d) / stddev_samp(d) * sqrt(count(d))
                WHEN count(d) > 1 AND min(d) != 0 THEN 'Infinity'::DOUBLE END AS t
    FROM pairs GROUP BY ALL
), sided AS (
    SELECT *, t * t > dof AS far, if(far, dof, t * t) / (dof + t * t) AS x,
           if(far, dof / 2, 0.5) AS a, if(far, 0.5, dof / 2) AS b
    FROM statistic
), beta AS (
    SELECT *, list_sum([x ^ (a + i) * (1 - x) ^ b
                        * exp(lgamma(a + b + i) - lgamma(a + i + 1) - lgamma(b))
                        FOR i IN range(120)]) AS ratio
    FROM sided
)
SELECT upload_id, line_no, protein_id, gene, mean_s, mean_r, round(mean_r - mean_s, 9) AS log2fc,
       CASE WHEN isinf(t) THEN 0 WHEN far THEN ratio ELSE 1 - ratio END AS p_value,
       coalesce(p_value < if(NOT isnan(p_cutoff), p_cutoff, 0.1)
                AND abs(log2fc) >= if(NOT isnan(fc_cutoff), fc_cutoff, 0.585), false) AS significant
FROM beta JOIN uploads USING (upload_id)
