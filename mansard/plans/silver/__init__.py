"""The silver layer: typed, deduplicated and filtered sales, housing and census tables."""
