"""Iterative sigma clipping per group, in few passes over the data.

The values retained by clipping always form an interval. Each pass aggregates a group's remaining
values into narrow histogram bins, and a task then runs as many clipping iterations as those bins
determine exactly. Another pass is needed only when a bound falls between two values in the same
bin, and only for that group. Tasks therefore process a group's histogram, never its rows.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mansard.operators.skew import lookup_join
from mansard.sources.scratch import materialize, get_write_metrics

_STATE_SCHEMA = "n_values long, n_kept long, n_cuts int, mean double, low double, high double, done boolean"


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_sigma: float = 3.0,
    tolerance: float = 1e-9,
    bin_width: float = 1 / 1024,
) -> DataFrame:
    """Iteratively remove values more than ``n_sigma`` standard deviations from the group mean.

    Returns one row per group with ``n_values``, ``n_kept``, the ``mean`` of the retained values,
    and ``n_cuts``, the number of iterations that removed values before convergence. Values must be
    finite and span a modest number of bins, as log-scaled values do. ``bin_width`` affects the
    number of passes, not the result.
    """
    values = materialize(
        df.select(*keys, F.col(value_col).alias("_value")).dropna(subset="_value")
    )
    remaining = values.withColumns(
        {
            "n_values": F.lit(None).cast("long"),
            "n_cuts": F.lit(0),
            "low": F.lit(-math.inf),
            "high": F.lit(math.inf),
        }
    )
    schema = StructType(
        [*values.select(*keys).schema, *StructType.fromDDL(_STATE_SCHEMA)]
    )
    clip_batches = _make_clip_task(keys, n_sigma, tolerance)
    converged_dfs = []
    while True:
        histograms = _build_histograms(remaining, keys, bin_width)
        state = materialize(
            histograms.mapInArrow(clip_batches, schema), unfinished=~F.col("done")
        )
        converged_dfs.append(state.filter("done").drop("low", "high", "done"))
        if not get_write_metrics(state).counts["unfinished"]:
            return reduce(DataFrame.unionByName, converged_dfs)
        remaining = lookup_join(values, state, keys).filter(
            ~F.col("done") & F.col("_value").between(F.col("low"), F.col("high"))
        )


def _build_histograms(
    df: DataFrame, keys: Sequence[str], bin_width: float
) -> DataFrame:
    group_cols = [*keys, "n_values", "n_cuts", "low", "high"]
    value = F.col("_value")
    bin_stats = F.array(
        F.count("*").cast("double"),
        F.avg(value),
        F.var_pop(value),
        F.min(value),
        F.max(value),
    )
    return (
        df.groupBy(*group_cols, F.floor(value / bin_width))
        .agg(bin_stats.alias("bin"))
        .groupBy(*group_cols)
        .agg(F.flatten(F.collect_list("bin")).alias("bins"))
    )


def _make_clip_task(keys: Sequence[str], n_sigma: float, tolerance: float):
    """Build the ``mapInArrow`` clipping function, as a closure so that it is pickled by value."""

    def clip_group(
        bins: np.ndarray, n_values: int | None, n_cuts: int, low: float, high: float
    ):
        n_values = n_values or int(bins[:, 0].sum())
        while True:
            counts, means, variances, bin_min, bin_max = bins.T
            mean = np.average(means, weights=counts)
            variance = np.average(variances + (means - mean) ** 2, weights=counts)
            threshold = n_sigma * math.sqrt(variance) + tolerance
            low = max(low, mean - threshold)
            high = min(high, mean + threshold)
            inside = (bin_min >= low) & (bin_max <= high)
            outside = (bin_max < low) | (bin_min > high)
            done = bool(inside.all())
            n_cuts += not done
            if done or not (inside | outside).all():
                return (
                    n_values,
                    int(counts.sum()),
                    np.int32(n_cuts),
                    mean,
                    low,
                    high,
                    done,
                )
            bins = bins[inside]

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = batch.select(["n_values", "n_cuts", "low", "high"]).to_pylist()
            results = [
                clip_group(bins.values.to_numpy().reshape(-1, 5), **state)
                for bins, state in zip(batch["bins"], states)
            ]
            names = ["n_values", "n_kept", "n_cuts", "mean", "low", "high", "done"]
            columns = [*batch.select(keys).columns, *map(pa.array, zip(*results))]
            yield pa.record_batch(columns, names=[*keys, *names])

    return clip_batches
