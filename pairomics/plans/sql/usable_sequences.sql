SELECT seq_id, residues, length(residues) AS sequence_length,
       nullif(upper(regexp_replace(gene, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS gene
FROM protein_sequences WHERE residues != ''
