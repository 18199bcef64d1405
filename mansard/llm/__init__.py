"""Corpus preprocessing for language model training: filter, deduplicate, scan and tokenize.

Nothing else in the library imports this package. Its transforms take a DataFrame with any schema
and the names of the columns they need. Unless documented otherwise, they return every input row
with the output columns added, overwriting any input column of the same name.
"""
