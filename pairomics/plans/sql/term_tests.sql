-- Every over-representation test, by the kind of gene list and its name within the study.
-- uses: gene_mentions, measured_genes, network_components, term_members, read_gene_sets
-- uses: csv_differential_job
WITH uploaded AS (
    SELECT upload_id, unnest(string_split(gene, ';')) AS piece
    FROM csv_differential_job WHERE significant
), lists AS (
    SELECT 'significant' AS kind, '' AS name, study_id, gene FROM measured_genes WHERE hit
    UNION SELECT 'measured', '', study_id, gene FROM measured_genes WHERE hit
    UNION SELECT 'custom', '', study_id, gene FROM measured_genes WHERE hit
    UNION SELECT 'direction', if(log2fc > 0, 'up', 'down'), study_id, gene
          FROM gene_mentions WHERE hit
    UNION SELECT 'component', component, study_id, node FROM network_components
    UNION SELECT 'upload', '', upload_id,
                 upper(regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
          FROM uploaded
), members AS (
    SELECT *, count(*) OVER (PARTITION BY custom, library, organism, term) AS term_genes,
           count(DISTINCT gene) OVER (PARTITION BY custom, library, organism) AS library_genes
    FROM (SELECT false AS custom, * FROM term_members
          UNION ALL SELECT true, library, '', term, gene FROM read_gene_sets)
), measured AS (
    SELECT DISTINCT 'measured' AS kind, study_id, organism, term,
           count(*) OVER (PARTITION BY study_id, organism, term) AS term_measured,
           count(DISTINCT gene) OVER (PARTITION BY study_id, organism) AS library_measured
    FROM measured_genes JOIN term_members USING (gene) WHERE library = 'pathway'
), matched AS (
    SELECT *, count(DISTINCT gene) OVER (PARTITION BY kind, name, study_id, library, organism) AS n
    FROM lists JOIN members USING (gene)
    WHERE custom = (kind = 'custom')
      AND (custom OR library = 'pathway' OR kind = 'significant' AND length(gene) > 1)
), counted AS (
    SELECT kind, name, study_id, library, organism, term, n,
           coalesce(term_measured, term_genes) AS marked,
           coalesce(library_measured, library_genes) AS total,
           count(*) AS k, string_agg(gene, ';' ORDER BY gene) AS genes
    FROM matched LEFT JOIN measured USING (kind, study_id, organism, term) GROUP BY ALL
), tested AS (
    SELECT *, least(1, list_sum([
               exp(lgamma(marked + 1) - lgamma(i + 1) - lgamma(marked - i + 1)
                   + lgamma(total - marked + 1) - lgamma(n - i + 1)
                   - lgamma(total - marked - n + i + 1)
                   - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))
               FOR i IN generate_series(k, least(marked, n))])) AS p_value
    FROM counted
), scaled AS (
    SELECT *, p_value * count(*) OVER tests / row_number() OVER (tests ORDER BY p_value) AS q
    FROM tested WINDOW tests AS (PARTITION BY kind, name, study_id, library, organism)
)
SELECT kind, name, study_id, library, organism, term, k || '/' || marked AS overlap_text,
       k AS observed, marked AS term_size, n AS query_size, total AS universe_size, p_value,
       min(q) OVER (PARTITION BY kind, name, study_id, library, organism ORDER BY p_value DESC)
           AS p_adjusted,
       k * (total - marked - n + k) / greatest((marked - k) * (n - k), 1) AS odds_ratio,
       printf('%.8e', p_value)::DOUBLE AS p_order, genes
FROM scaled
