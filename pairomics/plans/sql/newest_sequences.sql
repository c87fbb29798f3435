-- uses: usable_sequences
SELECT * FROM usable_sequences WHERE gene IS NOT NULL
QUALIFY seq_id = max(seq_id) OVER (PARTITION BY gene)
