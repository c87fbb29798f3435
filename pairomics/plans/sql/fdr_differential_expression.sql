-- uses: called_proteins
WITH scaled AS (
    SELECT *, p_value * count(p_value) OVER (PARTITION BY study_id)
              / row_number() OVER (PARTITION BY study_id ORDER BY p_value NULLS LAST) AS q
    FROM called_proteins
), adjusted AS (
    SELECT *, min(q) OVER (PARTITION BY study_id ORDER BY p_value DESC NULLS FIRST) AS p_adjusted
    FROM scaled
)
SELECT row_id, study_id, log2fc, p_value, p_adjusted,
       if(p_adjusted = 0, 'Infinity'::DOUBLE, -log10(p_adjusted)) AS neg_log10_padj,
       CASE WHEN p_adjusted < 0.1 AND log2fc >= 1.5 THEN 'Upregulated'
            WHEN p_adjusted < 0.1 AND log2fc <= -1.5 THEN 'Downregulated'
            ELSE 'Nonsignificant' END AS category
FROM adjusted
