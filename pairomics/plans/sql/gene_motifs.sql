-- The built-in motifs in each gene's newest sequence.
-- uses: motif_scan, newest_sequences, motif_catalog
SELECT * FROM motif_scan JOIN motif_catalog USING (motif) SEMI JOIN newest_sequences USING (seq_id)
