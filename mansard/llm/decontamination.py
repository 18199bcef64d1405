"""Detect and remove benchmark contamination in training data.

Benchmark items are tokenized into words (runs of ASCII letters, digits and any non-ASCII
characters, with A-Z lowercased) and indexed in a generalized suffix automaton. Tasks stream each
document's words through it to find the longest match ending at each word. Documents are never
shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.batches import make_kernel_udf, text_of, unique_column_name
from mansard.llm.kernels.overlaps import OverlapScanner
from mansard.llm.spans import total, replace_spans
from mansard.sources.scratch import materialize, release

_SPANS_SCHEMA = (
    "array<struct<first_word int, end_word int, first_byte int, end_byte int>>"
)
_SCAN_SCHEMA = f"struct<n_words long, spans {_SPANS_SCHEMA}, items array<string>>"

# Placeholder for a removed passage, so the surrounding words cannot form a new match.
REMOVED_MARKER = "[removed]"


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: a match needs ``min_words`` words or ``min_coverage`` of its item.

    Each automaton is built from about ``block_bytes`` of items and uses roughly 50 times that much
    memory per Python worker. Larger benchmarks are matched block by block, with the same result.
    An item is never split across blocks.
    """

    min_words: int = 10
    min_coverage: float = 1.0
    block_bytes: int = 4 * 1024 * 1024

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive and min_coverage above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    limits: MatchLimits = MatchLimits(),
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark_df`` (``item_id``, ``text``).

    ``spans`` lists the matched passages in order, as zero-based, end-exclusive word and UTF-8 byte
    offsets. ``n_hit`` is the matched word count and ``n_words`` the total. ``item_ids`` holds the
    distinct ids of the matched items, sorted as strings.

    Null or empty text, on either side, has no words and never matches. An empty benchmark produces
    no matches. Text is never truncated. Duplicate documents get identical results, duplicate items
    count once, and items with a null id match but are not listed. Empty input produces empty
    output, and output columns overwrite input columns of the same name.
    """
    scan_col = unique_column_name(docs, "_found")
    scan_result = F.col(scan_col)
    output_columns = {
        "n_words": scan_result["n_words"],
        "n_hit": _count_matched_words(scan_result),
        "spans": scan_result["spans"],
        "item_ids": scan_result["items"],
    }
    return (
        _scan_for_overlaps(docs, benchmark_df, text_col, limits, scan_col)
        .withColumns(output_columns)
        .drop(scan_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    limits: MatchLimits = MatchLimits(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace the spans matched by :func:`find_contamination` with ``[removed]``.

    Documents whose fraction of matched words exceeds ``max_hit_ratio`` are dropped. All other rows
    and columns are preserved, including null and empty text, regardless of column names.
    """
    scan_col = unique_column_name(docs, "_found")
    scan_result = F.col(scan_col)
    return (
        _scan_for_overlaps(docs, benchmark_df, text_col, limits, scan_col)
        .filter(
            _count_matched_words(scan_result) <= scan_result["n_words"] * max_hit_ratio
        )
        .withColumn(
            text_col,
            replace_spans(text_of(text_col), scan_result["spans"], REMOVED_MARKER),
        )
        .drop(scan_col)
    )


def _count_matched_words(scan_result: Column) -> Column:
    return total(
        F.transform(
            scan_result["spans"], lambda span: span["end_word"] - span["first_word"]
        )
    )


def _scan_for_overlaps(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_col: str,
    limits: MatchLimits,
    scan_col: str,
) -> DataFrame:
    """Add scan results as ``scan_col``, with one pass per block so a task holds one automaton."""
    scan_result = F.col(scan_col)
    scan_input = F.struct(
        text_of(text_col).alias("text"),
        scan_result["spans"].alias("spans"),
        scan_result["items"].alias("items"),
    )
    docs = docs.withColumn(
        scan_col, F.expr("struct(0, array(), array())").cast(_SCAN_SCHEMA)
    )
    materialized_dfs = []
    for block_index, block in enumerate(
        _iter_item_blocks(benchmark_df, limits.block_bytes)
    ):
        if block_index:
            docs = materialize(docs)
            release(*materialized_dfs)
            materialized_dfs = [docs]
        ids = block["item_id"].to_pylist()
        texts = block["text"].combine_chunks()
        scanner = OverlapScanner(ids, texts, limits.min_words, limits.min_coverage)
        docs = docs.withColumn(
            scan_col,
            make_kernel_udf(docs.sparkSession, scanner, _SCAN_SCHEMA)(scan_input),
        )
    return docs


def _iter_item_blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash distinct items into blocks of about ``block_bytes`` and collect one block at a time."""
    benchmark_df = benchmark_df.select(
        *[text_of(name).alias(name) for name in ("item_id", "text")]
    ).distinct()
    (n_bytes,) = benchmark_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = max(1, math.ceil((n_bytes or 0) / block_bytes))
    hash_bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block_index in range(n_blocks):
        yield benchmark_df.filter(hash_bucket == block_index).toArrow()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matched words and benchmark items for each document."""
    docs = corpus.read_documents(spark, data_dir)
    return find_contamination(docs, corpus.read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
