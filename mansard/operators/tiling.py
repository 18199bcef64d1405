"""A salted join for keys that may be heavily skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators.skew import lookup_join
from mansard.session import get_parallelism
from mansard.sources.scratch import materialize, get_write_metrics

_SALT_COLUMNS = ["_left_share", "_right_share"]


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 512
) -> DataFrame:
    """Inner join on ``keys``, salting skewed keys to distribute their row pairs across tasks.

    On each side, a skewed key's rows are hashed into salt buckets of about ``rows_per_salt`` rows,
    and each pair of left and right buckets is joined separately. Both sides are read twice.
    """
    skewed_keys = materialize(
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.ceil(F.count_if("is_left") / rows_per_salt).alias("_left_shares"),
            F.ceil(F.count_if(~F.col("is_left")) / rows_per_salt).alias(
                "_right_shares"
            ),
        )
        .filter("_left_shares * _right_shares > 1")
    )
    if not get_write_metrics(skewed_keys).n_rows:
        return left.join(right.hint("merge"), list(keys))

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        n_salts, n_other_salts = (
            F.coalesce(f"{name}s", F.lit(1)) for name in (salt_col, other_salt_col)
        )
        return (
            lookup_join(df, skewed_keys, keys, "left", store=False)
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), n_salts))
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), n_other_salts - 1))
            )
            .select(*df.columns, *_SALT_COLUMNS)
            .repartition(get_parallelism(df.sparkSession), *keys, *_SALT_COLUMNS)
        )

    joined_df = add_salt(left, *_SALT_COLUMNS).join(
        add_salt(right, *_SALT_COLUMNS[::-1]).hint("merge"), [*keys, *_SALT_COLUMNS]
    )
    return joined_df.drop(*_SALT_COLUMNS)
