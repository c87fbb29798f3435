-- uses: upload_fields
WITH files AS (
    SELECT upload_id, arg_min(trimmed, place) AS names, count(*) - 1 AS records
    FROM upload_fields GROUP BY ALL
), checked AS (
    SELECT *, control_cols || case_cols AS design, ['Gene'] || design AS needed,
           list_filter(needed, lambda name, i: name IS NOT NULL AND list_position(needed, name) = i
                                               AND list_position(names, name) IS NULL) AS lacking
    FROM uploads LEFT JOIN files USING (upload_id)
)
SELECT upload_id, coalesce(len(names), 0) AS header_fields, coalesce(records, 0) AS data_lines,
       coalesce(array_to_string(lacking, ';'), '') AS missing_columns,
       CASE WHEN len(control_cols) != len(case_cols) OR len(design) = 0
                 OR list_unique(design) < len(design) THEN 'bad_design'
            WHEN data_lines = 0 THEN 'no_rows'
            WHEN len(lacking) > 0 THEN 'missing_column'
            ELSE 'ok' END AS verdict
FROM checked
