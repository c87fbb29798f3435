-- uses: finite_intensities
SELECT study_id, sample_name, count(*) AS proteins, count(*) FILTER (cell IS NULL) AS missing
FROM (SELECT study_id, unnest(['s1', 's2', 's3', 'r1', 'r2', 'r3']) AS sample_name,
             unnest([s1, s2, s3, r1, r2, r3]) AS cell
      FROM finite_intensities)
GROUP BY ALL
