"""Fuzzy matching by edit distance, without comparing all pairs.

Texts are compared only within small buckets. There are up to three bucketing stages, each more
expensive and more selective than the last, and a text moves to the next stage only if its bucket is
oversized. Every stage guarantees that two similar texts share a bucket, so no pair is missed:

1. Bucket by the blocking key alone.
2. Bucket by what remains after erasing some character classes. An edit affects at most two classes,
   so at least one combination of classes erases all the differences.
3. Bucket by deletion neighbourhood: every way of deleting up to ``max_edits`` characters from a
   prefix of the *core*, which is the text without its bucket's common prefix and suffix.

Buckets that are still oversized are spread across tasks with a salted join.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.operators.skew import lookup_join
from mansard.operators.tiling import salted_join
from mansard.session import get_parallelism
from mansard.sources.scratch import materialize, get_write_metrics

# Letters by descending frequency in French, so that round-robin assignment gives balanced classes.
_ALPHABET = "EASINTRULODCPMVGFBQHXJYZKW1234567890"
_SPARED_CLASSES = 3

_ENTRY_COLUMNS = ("_text", "_core", "_parities")

# The number of deletion variants grows quadratically with length, so only this many leading
# characters of a core are used. The prefixes of two similar cores always share a variant too.
_DELETION_SPAN = 24


def find_similar_texts(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    bucket_capacity: int = 128,
) -> DataFrame:
    """Find pairs of distinct texts with the same ``block_keys`` and at most ``max_edits`` apart.

    Returns the blocking keys, ``text_a`` and ``text_b`` in sorted order, and their Levenshtein
    distance in code points as ``edit_distance``. Results are exact for any text, but uppercase
    input is fastest. ``bucket_capacity`` only affects performance.
    """
    bucket_keys = ["_bucket", *block_keys]
    pair_dfs = []

    def add_candidate_pairs(bucketed_df: DataFrame, use_salting: bool = False) -> None:
        other_df = bucketed_df.withColumnsRenamed(
            {name: f"_other{name}" for name in _ENTRY_COLUMNS}
        )
        if use_salting:
            joined_df = salted_join(bucketed_df, other_df, bucket_keys)
        else:
            joined_df = bucketed_df.join(other_df.hint("merge"), bucket_keys)
        parity_filter = f"bit_count(_parities ^ _other_parities) <= {2 * max_edits}"
        pair_dfs.append(
            joined_df.filter(f"{parity_filter} AND _text < _other_text").select(
                *block_keys,
                F.col("_text").alias("text_a"),
                F.col("_other_text").alias("text_b"),
                F.levenshtein("_core", "_other_core", max_edits).alias("edit_distance"),
            )
        )

    def compare_small_buckets(bucketed_df: DataFrame) -> DataFrame | None:
        """Compare texts within small buckets and return the rows of oversized buckets, if any."""
        bucketed_df = materialize(bucketed_df)
        bucket_sizes = bucketed_df.groupBy(*bucket_keys).count()
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > bucket_capacity)
        )
        if not get_write_metrics(oversized_buckets).n_rows:
            add_candidate_pairs(bucketed_df)
            return None
        small_buckets_df = lookup_join(
            bucketed_df, oversized_buckets, bucket_keys, "left_anti"
        )
        add_candidate_pairs(small_buckets_df)
        return lookup_join(bucketed_df, oversized_buckets, bucket_keys, "left_semi")

    texts = df.select(*block_keys, F.col(text_col).alias("_text")).dropna().distinct()
    blocked_df = texts.withColumns(
        {"_core": F.col("_text"), "_parities": _char_parity_mask(), "_bucket": F.lit(0)}
    )
    remaining_df = compare_small_buckets(blocked_df)
    if remaining_df is not None:
        remaining_df = compare_small_buckets(
            _bucket_by_erasure(_repartition_distinct_texts(remaining_df), max_edits)
        )
    if remaining_df is not None:
        cores = _repartition_distinct_texts(
            _trim_common_affixes(remaining_df, bucket_keys)
        )
        add_candidate_pairs(
            materialize(_bucket_by_deletion(cores, max_edits)), use_salting=True
        )
    return (
        reduce(DataFrame.unionByName, pair_dfs)
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _char_parity_mask() -> Column:
    """Return a bitmask of the characters that occur an odd number of times in a text.

    An edit flips at most two bits, so comparing masks prunes most pairs in a bucket much faster
    than computing their edit distance.
    """
    return F.expr(
        "aggregate(split(_text, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, ascii(c)))"
    )


def _repartition_distinct_texts(bucketed_df: DataFrame) -> DataFrame:
    """Deduplicate texts and repartition across all tasks, since each will explode to many rows."""
    texts = bucketed_df.drop("_bucket").distinct()
    return texts.repartition(
        get_parallelism(texts.sparkSession), F.xxhash64(*texts.columns)
    )


def _bucket_by_erasure(texts: DataFrame, max_edits: int) -> DataFrame:
    n_classes = 2 * max_edits + _SPARED_CLASSES
    char_classes = [_ALPHABET[start::n_classes] for start in range(n_classes)]
    buckets_sql = ", ".join(
        f"xxhash64({index}, regexp_replace(_text, '[^{''.join(retained_classes)}]+', ''))"
        for index, retained_classes in enumerate(
            combinations(char_classes, _SPARED_CLASSES)
        )
    )
    return texts.withColumn("_bucket", F.expr(f"explode(array({buckets_sql}))"))


def _trim_common_affixes(
    bucketed_df: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``_core`` and hash them into ``_ends``.

    Edit distances within a bucket are unchanged.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        char_matches = F.zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y))
        return (F.array_position(char_matches, False) - 1).cast("int")

    text = F.col("_text")
    prefix_len = F.col("_head")
    suffix_len = F.col("_tail")
    max_suffix_len = F.min(F.length(text)) - common_prefix_length(text)
    affix_lengths = bucketed_df.groupBy(*bucket_keys).agg(
        common_prefix_length(text).alias("_head"),
        F.least(common_prefix_length(F.reverse(text)), max_suffix_len).alias("_tail"),
    )
    trimmed_columns = {
        "_core": F.substring(
            text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
        ),
        "_ends": F.xxhash64(
            prefix_len, suffix_len, F.left(text, prefix_len), F.right(text, suffix_len)
        ),
    }
    return (
        lookup_join(bucketed_df, affix_lengths, bucket_keys)
        .withColumns(trimmed_columns)
        .drop("_head", "_tail")
    )


def _bucket_by_deletion(cores: DataFrame, max_edits: int) -> DataFrame:
    variants = cores.withColumns(
        {"_rest": F.left("_core", F.lit(_DELETION_SPAN)), "_at": F.lit(1)}
    )
    for _ in range(max_edits):
        # Delete from left to right; the position just past the end is a no-op.
        variants = variants.withColumn(
            "_at", F.explode(F.sequence("_at", F.length("_rest") + 1))
        ).withColumn("_rest", F.overlay("_rest", F.lit(""), "_at", 1))
    bucketed_df = variants.select(
        *cores.columns, F.xxhash64("_ends", "_rest").alias("_bucket")
    )
    return bucketed_df.drop("_ends").distinct()
