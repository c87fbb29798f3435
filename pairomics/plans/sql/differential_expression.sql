-- uses: called_proteins
SELECT * EXCLUDE (category, hit) FROM called_proteins
