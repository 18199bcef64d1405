WITH RECURSIVE parents AS (
    SELECT id_parcelle, min(ancien_id_parcelle) AS parent_parcel
    FROM ${register_rows}
    WHERE id_parcelle <> ancien_id_parcelle
    GROUP BY id_parcelle
),
descendants AS (
    SELECT id_parcelle, parent_parcel AS origin_parcel, 1 AS depth
    FROM parents
    WHERE parent_parcel NOT IN (SELECT id_parcelle FROM parents)
    UNION ALL
    SELECT parents.id_parcelle, origin_parcel, depth + 1
    FROM parents JOIN descendants ON parent_parcel = descendants.id_parcelle
)
SELECT id_parcelle, parent_parcel, origin_parcel, depth, depth IS NULL AS loops
FROM parents LEFT JOIN descendants USING (id_parcelle)
