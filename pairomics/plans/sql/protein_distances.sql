-- uses: z_profiles, top_proteins
WITH kept AS (SELECT * FROM z_profiles SEMI JOIN top_proteins USING (row_id))
SELECT a.study_id, a.row_id AS row_id_a, b.row_id AS row_id_b, list_distance(a.z, b.z) AS distance
FROM kept a JOIN kept b ON a.study_id = b.study_id AND a.row_id < b.row_id
