WITH feed AS (
    SELECT *, revision_id = max(revision_id) OVER (PARTITION BY id_mutation) AS is_newest
    FROM ${deed_rows}
    WHERE revision_id IS NOT NULL AND id_mutation IS NOT NULL
)
SELECT id_mutation, max(feed.revision_id) AS revision_id,
       count(DISTINCT feed.revision_id) AS n_revisions,
       bool_or(feed.is_deleted AND is_newest) AS is_deleted,
       CASE WHEN NOT bool_or(feed.is_deleted AND is_newest)
            THEN max(feed.price) FILTER (is_newest AND isfinite(feed.price)) END AS price,
       min(received_utc) FILTER (is_newest) AS received_at
FROM feed
GROUP BY id_mutation
