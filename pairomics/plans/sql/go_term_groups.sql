-- uses: go_enrichment
WITH RECURSIVE terms AS (
    SELECT *, string_split(genes, ';') AS hits FROM go_enrichment WHERE significant
), links AS (
    SELECT study_id, organism, a.term AS reached, b.term AS further
    FROM terms a JOIN terms b USING (study_id, organism)
    WHERE 2 * len(list_intersect(a.hits, b.hits)) >= len(list_distinct(a.hits || b.hits))
), reach AS (
    SELECT study_id, organism, term, term AS reached FROM terms
    UNION
    SELECT study_id, organism, term, further FROM reach JOIN links USING (study_id, organism, reached)
), grouped AS (
    SELECT r.study_id, r.organism, r.term,
           first(t.term ORDER BY printf('%.8e', t.p_value)::DOUBLE, t.term) AS lead_term,
           count(*) AS group_terms, len(list_distinct(flatten(list(t.hits)))) AS group_genes
    FROM reach r JOIN terms t
      ON (r.study_id, r.organism, r.reached) = (t.study_id, t.organism, t.term)
    GROUP BY ALL
)
SELECT study_id, organism, term, p_adjusted, lead_term, group_terms, group_genes
FROM grouped JOIN terms USING (study_id, organism, term)
