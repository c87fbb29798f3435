-- uses: finite_intensities
SELECT row_id, unnest(['SEN1', 'SEN2', 'SEN3', 'RES1', 'RES2', 'RES3']) AS sample_label, study_id,
       coalesce(nullif(gene, ''), protein_id) AS row_label,
       unnest(['SEN', 'SEN', 'SEN', 'RES', 'RES', 'RES']) AS cohort,
       unnest([1, 2, 3, 1, 2, 3])::BIGINT AS replicate,
       unnest([s1, s2, s3, r1, r2, r3]) AS intensity
FROM finite_intensities
