-- The t tail is an incomplete beta ratio, taken from its power series on the side below one half.
WITH sides AS (
    SELECT row_id, study_id,
           [x FOR x IN [s1, s2, s3] IF isfinite(x)] AS s,
           [x FOR x IN [r1, r2, r3] IF isfinite(x)] AS r
    FROM protein_intensities
), statistic AS (
    SELECT row_id, study_id, len(s) AS n_s, len(r) AS n_r,
           if(n_s > 1, list_var_samp(s) / n_s, NULL) AS vs,
           if(n_r > 1, list_var_samp(r) / n_r, NULL) AS vr,
           CASE WHEN vs + vr > 0 THEN (list_avg(r) - list_avg(s)) / sqrt(vs + vr)
                WHEN vs + vr = 0 AND r[1] != s[1] THEN sign(r[1] - s[1]) * 'Infinity'::DOUBLE
           END AS t,
           if(vs + vr > 0, (vs + vr) ^ 2 / (vs ^ 2 / (n_s - 1) + vr ^ 2 / (n_r - 1)), NULL) AS dof
    FROM sides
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
SELECT row_id, study_id, n_s, n_r, t AS t_stat, dof,
       CASE WHEN isinf(t) THEN 0 WHEN far THEN ratio ELSE 1 - ratio END AS p_value
FROM beta
