-- A mark is put before every match. Its place, less the marks before it, is the match's start.
-- uses: read_fasta_sequences, motif_catalog
WITH asked AS (
    SELECT *, unnest((SELECT list(m) FROM motif_catalog m WHERE built_in), recursive := true)
    FROM read_fasta_sequences
), located AS (
    SELECT *, [length(piece) FOR piece IN string_split(
                   regexp_replace(residues, regex, chr(1) || '\0', 'g'), chr(1))] AS gaps,
           [list_sum(gaps[:i]) FOR i IN range(1, len(gaps))] AS starts
    FROM asked
)
SELECT file_id, line_no, motif, gene, len(starts) AS hits,
       hits / sequence_length * 1000 AS density, array_to_string(starts, ';') AS positions
FROM located WHERE hits > 0
