"""Hot key detection and skew-aware joins.

A group is *hot* when it alone would fill more than half of an average shuffle partition. There can
thus be at most twice as many hot groups as partitions, regardless of table size. Classifying a
group as hot only affects the execution strategy, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.session import MAX_BROADCAST_BYTES, MIN_HOT_GROUP_ROWS, get_parallelism
from mansard.sources.scratch import materialize, get_write_metrics

_BUCKETS_PER_TASK = 16

# Per-row hash table overhead, in addition to the row's values.
_BROADCAST_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class HotGroups:
    """The hot groups of a table, identified by their key hashes."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    n_slices: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of regular groups and the rows of hot groups."""
        is_hot = _is_in(_hash_sql(self.keys), self.hashes)
        return df.filter(~is_hot), df.filter(is_hot)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _is_in(value_sql: str, values: Sequence[int]) -> Column:
    return F.expr(f"{value_sql} IN ({', '.join(f'{value}L' for value in values)})")


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Find hot groups by counting rows per hash bucket, then per key in oversized buckets only.

    Only hashes are shuffled, and only a few counts per shuffle partition are collected.
    """
    n_tasks = get_parallelism(df.sparkSession)
    key_hash = _hash_sql(keys)
    bucket_sql = f"pmod({key_hash}, {n_tasks * _BUCKETS_PER_TASK})"
    bucket_sizes = dict(df.groupBy(F.expr(bucket_sql)).count().collect())
    threshold = max(
        MIN_HOT_GROUP_ROWS.of(df.sparkSession),
        sum(bucket_sizes.values()) // (2 * n_tasks),
    )
    oversized_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not oversized_buckets:
        return HotGroups(keys)
    group_sizes = (
        df.filter(_is_in(bucket_sql, oversized_buckets))
        .groupBy(F.expr(key_hash))
        .count()
    )
    hot_sizes = dict(group_sizes.filter(F.col("count") > threshold).collect())
    return HotGroups(
        keys, sorted(hot_sizes), n_slices=sum(hot_sizes.values()) // threshold + 1
    )


def with_hot_groups(
    df: DataFrame, keys: Sequence[str], store: bool = True
) -> tuple[DataFrame, HotGroups]:
    """Return ``df`` and its hot groups, first materializing it for reuse if ``store`` is set."""
    if not store:
        return df, find_hot_groups(df, keys)
    materialized_df = materialize(df)
    if get_write_metrics(materialized_df).n_rows <= MIN_HOT_GROUP_ROWS.of(
        df.sparkSession
    ):
        return materialized_df, HotGroups(keys)
    return materialized_df, find_hot_groups(materialized_df, keys)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table is small enough to broadcast."""
    metrics = get_write_metrics(materialized_df)
    n_bytes = metrics.n_bytes + metrics.n_rows * _BROADCAST_BYTES_PER_ROW
    return n_bytes <= MAX_BROADCAST_BYTES.of(materialized_df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    store: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    The lookup table is materialized, and broadcast if it is small enough. Otherwise only its rows
    for the hot keys are broadcast, and the remaining keys use a sort-merge join. That reads ``df``
    more than once, so it is materialized first; pass ``store=False`` if it is little more than a
    scan. The join keys must have the same types on both sides.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return _join_with_strategy(df, lookup_df, keys, how, "broadcast")
    df, hot_groups = with_hot_groups(df, keys, store)
    if not hot_groups:
        return _join_with_strategy(df, lookup_df, keys, how, "merge")
    (regular_df, hot_df), (_, hot_lookup_df) = hot_groups.split(df), hot_groups.split(
        lookup_df
    )
    return _join_with_strategy(regular_df, lookup_df, keys, how, "merge").unionByName(
        _join_with_strategy(hot_df, hot_lookup_df, keys, how, "broadcast")
    )


def _join_with_strategy(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, strategy: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    if strategy == "merge":
        # Lead with a hash: sorting is fastest when rows differ in the first bytes of the first key.
        join_condition = f"{_hash_sql(keys)} = {_hash_sql(list(aliases.values()))} AND {join_condition}"
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases).hint(strategy),
        F.expr(join_condition),
        how,
    )
    return joined_df.drop(*aliases.values())
