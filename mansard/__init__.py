"""Mansard: French property and social housing open data, from raw files to market reports."""

__version__ = "0.1.0"
