-- The typed rows of the register as it was published.
FROM ${deed_rows} WHERE revision_id IS NULL
