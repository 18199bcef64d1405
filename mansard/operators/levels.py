"""Lookups at several hierarchy levels at once, such as commune, department and country."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.operators.skew import lookup_join


def lookup_levels(
    df: DataFrame, lookup_df: DataFrame, key: str, levels: Mapping[str, Column]
) -> DataFrame:
    """Add a struct column per level with the ``lookup_df`` row that matches on ``key``, or null.

    Lookups are resolved for the distinct key combinations first, so ``df`` is joined only once.
    It is read multiple times without being materialized, so it should be little more than a scan.
    """
    keyed = df.withColumn("_keys", F.array(*levels.values()))
    exploded = (
        keyed.select("_keys")
        .distinct()
        .select("*", F.posexplode("_keys").alias("_at", key))
    )
    entries = lookup_df.select(
        key, F.struct(*lookup_df.drop(key).columns).alias("_entry")
    )
    level_aggs = [
        F.first(F.when(F.col("_at") == index, F.col("_entry")), ignorenulls=True).alias(
            name
        )
        for index, name in enumerate(levels)
    ]
    pivoted = lookup_join(exploded, entries, [key]).groupBy("_keys").agg(*level_aggs)
    return lookup_join(keyed, pivoted, ["_keys"], "left", store=False).drop("_keys")
