WITH assigned AS (
    SELECT file_id, line_no AS place, regexp_replace(line_text, '[\pZ\t-\r\x85]', ' ', 'g') AS text,
           max(line_no) FILTER (starts_with(line_text, '>'))
               OVER (PARTITION BY file_id ORDER BY line_no) AS head
    FROM fasta_lines WHERE NOT starts_with(line_text, ';')
)
SELECT file_id, head AS line_no,
       nullif(upper(regexp_extract(arg_min(text, place), '^> *([^ ]*)', 1)), '') AS gene,
       replace(string_agg(if(place = head, '', text), '' ORDER BY place), ' ', '') AS residues,
       length(residues) AS sequence_length
FROM assigned WHERE head IS NOT NULL GROUP BY file_id, head
