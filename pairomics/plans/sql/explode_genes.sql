WITH pieces AS (
    SELECT row_id, study_id, unnest(string_split(gene, ';')) AS piece,
           generate_subscripts(string_split(gene, ';'), 1) AS piece_no
    FROM protein_intensities
)
SELECT row_id, piece_no, study_id,
       upper(regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS symbol
FROM pieces WHERE symbol != ''
