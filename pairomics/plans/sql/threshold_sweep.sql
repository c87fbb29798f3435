-- uses: fdr_differential_expression
WITH based AS (
    SELECT study_id, log2fc,
           unnest(['raw', 'adjusted']) AS p_basis, unnest([p_value, p_adjusted]) AS p
    FROM fdr_differential_expression
), by_p AS (
    SELECT *, unnest([0.01, 0.05, 0.1])::DOUBLE AS p_cutoff FROM based
), by_both AS (
    SELECT *, unnest([0.585, 1.0, 1.5])::DOUBLE AS fc_cutoff FROM by_p
)
SELECT study_id, p_basis, p_cutoff, fc_cutoff,
       count(*) FILTER (p < p_cutoff AND log2fc >= fc_cutoff) AS up,
       count(*) FILTER (p < p_cutoff AND log2fc <= -fc_cutoff) AS down
FROM by_both GROUP BY ALL
