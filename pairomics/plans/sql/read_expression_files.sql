-- uses: upload_fields, validate_uploads
WITH samples AS (
    SELECT upload_id, 'control' AS cohort, unnest(control_cols) AS sample_name,
           generate_subscripts(control_cols, 1) AS replicate
    FROM uploads
    UNION ALL
    SELECT upload_id, 'case', unnest(case_cols), generate_subscripts(case_cols, 1) FROM uploads
), cells AS (
    SELECT upload_id, d.line_no, sample_name, cohort, replicate,
           nullif(d.fields[list_position(h.trimmed, 'Protein_ID')], '') AS protein_id,
           nullif(d.fields[list_position(h.trimmed, 'Gene')], '') AS gene,
           d.trimmed[list_position(h.trimmed, sample_name)] AS cell
    FROM validate_uploads JOIN samples USING (upload_id)
    JOIN upload_fields h USING (upload_id) JOIN upload_fields d USING (upload_id)
    WHERE verdict = 'ok' AND h.place = 1 AND d.place > 1
      AND NOT d.unclosed AND len(d.fields) <= header_fields
)
SELECT * EXCLUDE (cell),
       CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(cell AS DOUBLE)) THEN cell::DOUBLE END AS intensity
FROM cells
