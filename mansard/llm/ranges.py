"""Range partitioning with explicit bounds, for rows that must be replicated to adjacent ranges."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 40


def compute_range_bounds(df: DataFrame, key: Column, n_ranges: int) -> list:
    """Return ascending bounds on a string or integer ``key`` that split the rows into even ranges.

    The bounds are estimated from a sample whose target size depends only on ``n_ranges``.
    """
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(df.count(), 1))
    sample = df.sample(fraction, seed=0).select(key.alias("key")).dropna()
    keys = sorted(row["key"] for row in sample.collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def find_range_index(key: Column, bounds: Sequence[str] | Sequence[int]) -> Column:
    """Count the ``bounds`` below ``key`` using binary search. Return 0 for a null key."""
    if not bounds:
        return F.lit(0)
    element_type = "string" if isinstance(bounds[0], str) else "long"
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), f"array<{element_type}>")
    strides = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def search_step(n_below: Column, stride: Column) -> Column:
        is_below = F.get(bounds_array, n_below + stride - 1) < key
        return F.when(is_below, n_below + stride).otherwise(n_below)

    return F.aggregate(strides, F.lit(0), search_step)
