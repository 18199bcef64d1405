FROM ${stage_counts} UNPIVOT (n_rows FOR stage IN (loaded, duplicates, filtered, final))
