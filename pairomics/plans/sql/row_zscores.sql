-- uses: z_profiles
SELECT row_id, study_id,
       z[1] AS z_s1, z[2] AS z_s2, z[3] AS z_s3, z[4] AS z_r1, z[5] AS z_r2, z[6] AS z_r3
FROM protein_intensities LEFT JOIN z_profiles USING (row_id, study_id)
