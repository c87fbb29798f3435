-- The paired test of every original line (revision_id is null) and of every revision.
WITH versions AS (
    SELECT NULL::BIGINT AS revision_id, row_id, study_id, protein_id, gene, s1, s2, s3, r1, r2, r3
    FROM protein_intensities
    UNION ALL
    SELECT DISTINCT revision_id, row_id, study_id, protein_id, gene, s1, s2, s3, r1, r2, r3
    FROM intensity_revisions
), paired AS (
    SELECT *,
           list_avg([x FOR x IN [s1, s2, s3] IF isfinite(x)]) AS mean_s,
           list_avg([x FOR x IN [r1, r2, r3] IF isfinite(x)]) AS mean_r,
           [round(x, 9) FOR x IN [r1 - s1, r2 - s2, r3 - s3] IF isfinite(x)] AS d
    FROM versions
), statistic AS (
    SELECT *, CASE WHEN len(d) < 2 THEN NULL
                   WHEN list_min(d) < list_max(d)
                       THEN list_avg(d) / list_stddev_samp(d) * sqrt(len(d))
                   WHEN d[1] != 0 THEN sign(d[1]) * 'Infinity'::DOUBLE END AS t
    FROM paired
)
SELECT revision_id, row_id, study_id, protein_id, gene, mean_s, mean_r,
       round(mean_r - mean_s, 9) AS log2fc, len(d) AS n_pairs, t AS t_stat,
       CASE WHEN isinf(t) THEN 0
            WHEN len(d) = 2 THEN 2 * atan2(1, abs(t)) / pi()
            ELSE 2 / (t * t + 2 + abs(t) * sqrt(t * t + 2)) END AS p_value,
       CASE WHEN p_value < 0.1 AND log2fc >= 0.585 THEN 'Upregulated'
            WHEN p_value < 0.1 AND log2fc <= -0.585 THEN 'Downregulated'
            ELSE 'Nonsignificant' END AS category
FROM statistic
