-- uses: explode_genes, called_proteins
WITH firsts AS (
    SELECT * FROM explode_genes JOIN called_proteins USING (row_id, study_id)
    WHERE hit AND length(symbol) > 1
    QUALIFY row_number() OVER (
        PARTITION BY study_id, symbol ORDER BY log2fc DESC, row_id, piece_no) = 1
)
SELECT study_id, symbol AS gene,
       row_number() OVER (PARTITION BY study_id ORDER BY log2fc DESC, row_id, piece_no) AS rank,
       row_id, log2fc
FROM firsts QUALIFY rank <= 30
