-- uses: called_proteins, finite_intensities
SELECT study_id, quantified_at::DATE AS quantified_on, count(*) AS proteins,
       sum(6 - list_count([s1, s2, s3, r1, r2, r3]))::BIGINT AS missing_cells,
       count(*) FILTER (category = 'Upregulated') AS up,
       count(*) FILTER (category = 'Downregulated') AS down
FROM called_proteins JOIN finite_intensities USING (row_id, study_id)
WHERE quantified_at IS NOT NULL GROUP BY ALL
