"""The bronze layer: source ingestion and raw file profiling."""
