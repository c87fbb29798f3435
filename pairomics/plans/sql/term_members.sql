SELECT DISTINCT * FROM (
    SELECT library, organism, term,
           upper(regexp_replace(gene, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS gene
    FROM gene_sets)
WHERE gene != ''
