"""Batch jobs, grouped by layer or subject area."""
