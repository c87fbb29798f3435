-- uses: z_profiles
WITH cells AS (
    SELECT row_id, study_id, unnest(z) AS score, generate_subscripts(z, 1) AS place,
           unnest(['s1', 's2', 's3', 'r1', 'r2', 'r3']) AS name
    FROM z_profiles
)
SELECT a.study_id, a.name AS sample_a, b.name AS sample_b, count(*) AS proteins,
       sqrt(sum((a.score - b.score) ^ 2)) AS distance
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY ALL
