"""Tables updated incrementally with new batches and corrections, without a full rebuild."""
