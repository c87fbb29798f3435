SELECT * FROM intensity_revisions
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
