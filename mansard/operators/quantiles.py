"""Exact quantiles per group, without holding any group in memory.

Spark's ``percentile`` collects all values of a group on the heap of one task. Here a regular group
is sorted, which can spill to disk, and a hot group is never shuffled to a single task: a histogram
identifies the few bins that contain the target ranks, and only the values in those bins are sorted.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.operators.ordering import with_row_index, position_columns
from mansard.operators.skew import lookup_join, with_hot_groups

# Histogram bins per unit of log value: a bin's width is about 0.1% of its values' magnitude.
_BINS_PER_LOG_UNIT = 1024


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    store: bool = True,
) -> DataFrame:
    """Return one row per group with ``n_values``, ``mean`` and a column per entry of ``quantiles``.

    Quantile p of n sorted values is at position p * (n - 1), with linear interpolation.
    Values must be finite; nulls are ignored. Null keys are grouped like any other key.

    The input is read more than once. Pass ``store=False`` if ``df`` is cheaper to recompute than
    to materialize, for example when it only explodes a stored table.
    """
    values = df.select(*keys, F.col(value_col).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    values, hot_groups = with_hot_groups(values, keys, store)
    if not hot_groups:
        return _quantiles_by_sorting(values, keys, quantiles)
    regular_values, hot_values = hot_groups.split(values)
    return _quantiles_by_sorting(regular_values, keys, quantiles).unionByName(
        _quantiles_by_histogram(hot_values, keys, quantiles)
    )


def _quantiles_by_sorting(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
):
    ranked_df = values.withColumns(
        {**position_columns(keys, ["_value"], F.lit(1)), "_ties": F.lit(1)}
    )
    return _aggregate_quantiles(ranked_df, keys, quantiles, mean=F.avg("_value"))


def _quantiles_by_histogram(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
):
    signed_log = F.signum("_value") * F.log1p(F.abs("_value"))
    binned_df = values.withColumn("_bin", F.floor(signed_log * _BINS_PER_LOG_UNIT))
    bin_keys = [*keys, "_bin"]
    contains_target_rank = reduce(
        operator.or_,
        [
            _contains_rank(rank)
            for p in quantiles.values()
            for rank in _bounding_ranks(p)
        ],
    )
    target_bins = (
        binned_df.groupBy(*bin_keys)
        .agg(F.count("*").alias("_ties"), F.sum("_value").alias("_sum"))
        .withColumns(position_columns(keys, ["_bin"], F.col("_ties")))
        .withColumn(
            "_mean", F.sum("_sum").over(Window.partitionBy(*keys)) / F.col("group_rows")
        )
        .filter(contains_target_rank)
        .selectExpr(*bin_keys, "_mean", "rows_before AS _below_bin", "group_rows AS _n")
    )
    value_counts = (
        lookup_join(binned_df, target_bins, bin_keys, store=False)
        .groupBy(*target_bins.columns, "_value")
        .agg(F.count("*").alias("_ties"))
    )
    ranked_df = with_row_index(
        value_counts, bin_keys, ["_value"], weight="_ties"
    ).withColumns(
        {
            "rows_before": F.col("_below_bin") + F.col("rows_before"),
            "group_rows": F.col("_n"),
        }
    )
    return _aggregate_quantiles(ranked_df, keys, quantiles, mean=F.max("_mean"))


def _bounding_ranks(p: float) -> tuple[Column, Column]:
    position = (F.col("group_rows") - 1) * p
    return F.floor(position), F.ceil(position)


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("rows_before")).between(0, F.col("_ties") - 1)


def _aggregate_quantiles(
    ranked_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    mean: Column,
) -> DataFrame:
    """Aggregate ranked values into quantiles. Each row represents ``_ties`` equal values."""
    n_values = F.max("group_rows")

    def interpolate(p: float) -> Column:
        low, high = (
            F.max(F.when(_contains_rank(rank), F.col("_value")))
            for rank in _bounding_ranks(p)
        )
        fraction = ((n_values - 1) * p) % 1
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    return ranked_df.groupBy(*keys).agg(
        n_values.alias("n_values"),
        mean.alias("mean"),
        *[interpolate(p).alias(name) for name, p in quantiles.items()],
    )
