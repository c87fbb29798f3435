-- uses: called_proteins
SELECT study_id, count(*) AS proteins, count(*) FILTER (hit) AS significant,
       count(*) FILTER (category = 'Upregulated') AS up,
       count(*) FILTER (category = 'Downregulated') AS down
FROM called_proteins GROUP BY ALL
