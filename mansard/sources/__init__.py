"""Storage I/O: input tables, downloads, CSV files and persisted tables."""
