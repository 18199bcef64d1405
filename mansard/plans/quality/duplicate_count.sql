SELECT dataset, duplicates FROM ${stage_counts}
