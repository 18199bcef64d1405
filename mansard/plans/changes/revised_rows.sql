-- The typed rows of the register after all corrections.
WITH all_rows AS ${deed_rows},
newest AS (
    FROM all_rows
    WHERE revision_id IS NOT NULL AND id_mutation IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY id_mutation)
)
SELECT all_rows.* FROM all_rows ANTI JOIN newest USING (id_mutation) WHERE revision_id IS NULL
UNION ALL
(FROM newest QUALIFY NOT bool_or(is_deleted) OVER (PARTITION BY id_mutation))
