SELECT * EXCLUDE (run) FROM ${source_outcomes} WHERE run = 'newest'
