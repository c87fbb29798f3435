-- uses: measured_genes, newest_sequences
SELECT study_id, gene, if(hit, 'foreground', 'background') AS cohort, seq_id, sequence_length
FROM measured_genes JOIN newest_sequences USING (gene) WHERE length(gene) > 1
