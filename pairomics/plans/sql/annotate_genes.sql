-- uses: significant_genes, term_members
SELECT study_id, gene, library, organism, term
FROM significant_genes JOIN term_members USING (gene)
