-- The z-scores of the complete lines that vary.
-- uses: finite_intensities
SELECT row_id, study_id, [(x - list_avg(v)) / list_stddev_pop(v) FOR x IN v] AS z
FROM (SELECT *, [s1, s2, s3, r1, r2, r3] AS v FROM finite_intensities)
WHERE list_count(v) = 6 AND list_min(v) < list_max(v)
