"""Skew-tolerant ordered window operations for groups of any size.

A window function sorts each group in a single task, so these operators use one directly only for
non-skewed groups. A hot group is range-partitioned into consecutive slices. Each slice is windowed
separately, and one summary row per slice supplies the contribution of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mansard.operators.skew import HotGroups, lookup_join, with_hot_groups
from mansard.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the window frame to the whole partition, reusing the original window's sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Limit the window frame to the rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position_columns(
    keys: Sequence[str], order: Sequence[str], weight: Column
) -> dict[str, Column]:
    """Build ``rows_before`` and ``group_rows`` window columns for groups that fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return {
        "rows_before": F.sum(weight).over(cumulative_frame(window)) - weight,
        "group_rows": F.sum(weight).over(unbounded_frame(window)),
    }


def _assign_slices(
    hot_df: DataFrame, hot_groups: HotGroups, order: Sequence[str]
) -> DataFrame:
    """Assign slice IDs, materializing them because recomputation could change the range bounds."""
    partitioned = hot_df.repartitionByRange(
        hot_groups.n_slices, *hot_groups.keys, *order
    )
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add ``rows_before``, the zero-based index within the group, and its size ``group_rows``.

    ``order`` must be unique within each group. If given, ``weight`` is how many times a row counts.
    """
    df, hot_groups = with_hot_groups(df, keys)
    row_weight = F.col(weight) if weight else F.lit(1)
    if not hot_groups:
        return df.withColumns(position_columns(keys, order, row_weight))
    regular_df, hot_df = hot_groups.split(df)
    sliced = _assign_slices(hot_df, hot_groups, order)
    slice_keys = [*keys, _SLICE_COLUMN]
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .withColumns(position_columns(keys, [_SLICE_COLUMN], F.col("_size")))
        .drop("_size")
    )
    indexed = sliced.withColumn(
        "_in_slice", position_columns(slice_keys, order, row_weight)["rows_before"]
    )
    hot_result = (
        lookup_join(indexed, offsets, slice_keys)
        .withColumn("rows_before", F.col("rows_before") + F.col("_in_slice"))
        .drop(_SLICE_COLUMN, "_in_slice")
    )
    return regular_df.withColumns(
        position_columns(keys, order, row_weight)
    ).unionByName(hot_result)


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rows_before``, the number of group rows with a lower value, and ``group_rows``."""
    df, hot_groups = with_hot_groups(df, keys)
    window = Window.partitionBy(*keys).orderBy(value_col)
    ranks = {
        "rows_before": (F.rank().over(window) - 1).cast("long"),
        "group_rows": F.count("*").over(unbounded_frame(window)),
    }
    if not hot_groups:
        return df.withColumns(ranks)
    regular_df, hot_df = hot_groups.split(df)
    values = hot_df.groupBy(*keys, value_col).agg(F.count("*").alias("_ties"))
    values = with_row_index(values, keys, [value_col], weight="_ties").drop("_ties")
    return regular_df.withColumns(ranks).unionByName(
        lookup_join(hot_df, values, [*keys, value_col])
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    store: bool = True,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``carry`` columns.

    It is null for the first row of a group. ``order`` must be unique within each group. Pass
    ``store=False`` if ``df`` is already materialized.
    """
    df, hot_groups = with_hot_groups(df, keys, store)
    current = F.struct(*order, *carry)
    previous = F.lag(current).over(Window.partitionBy(*keys).orderBy(*order))
    if not hot_groups:
        return df.withColumn("previous", previous)
    regular_df, hot_df = hot_groups.split(df)
    sliced = _assign_slices(hot_df, hot_groups, order)
    slice_keys = [*keys, _SLICE_COLUMN]
    by_slice = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    boundary_rows = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(current).alias("_last"))
        .select(*slice_keys, F.lag("_last").over(by_slice).alias("_handed_over"))
    )
    previous_in_slice = F.lag(current).over(
        Window.partitionBy(*slice_keys).orderBy(*order)
    )
    hot_result = (
        lookup_join(
            sliced.withColumn("previous", previous_in_slice), boundary_rows, slice_keys
        )
        .withColumn("previous", F.coalesce("previous", "_handed_over"))
        .drop(_SLICE_COLUMN, "_handed_over")
    )
    return regular_df.withColumn("previous", previous).unionByName(hot_result)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column named by ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skew is not a concern.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)
