-- uses: explode_genes, term_members, undirected_edges, newest_sequences
WITH known AS (
    SELECT DISTINCT study_id, symbol,
           symbol IN (SELECT gene FROM term_members) AS term,
           symbol IN (SELECT unnest([node1, node2]) FROM undirected_edges) AS edge,
           symbol IN (SELECT gene FROM newest_sequences) AS residues
    FROM explode_genes
), unnamed AS (
    SELECT study_id,
           count(*) FILTER (row_id NOT IN (SELECT row_id FROM explode_genes)) AS unnamed_rows
    FROM protein_intensities GROUP BY study_id
)
SELECT study_id, unnamed_rows, count(symbol) AS genes, count(*) FILTER (term) AS with_term,
       count(*) FILTER (edge) AS with_edge, count(*) FILTER (residues) AS with_sequence,
       count(*) FILTER (NOT (term OR edge OR residues)) AS unmatched
FROM unnamed LEFT JOIN known USING (study_id) GROUP BY ALL
