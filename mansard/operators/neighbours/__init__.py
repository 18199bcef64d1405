"""Exact geospatial nearest-neighbour search whose cost per point does not grow with density."""
