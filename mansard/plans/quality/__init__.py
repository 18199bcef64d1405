"""Data quality audits, checks and repairs for the rows that cleaning drops or retains."""
