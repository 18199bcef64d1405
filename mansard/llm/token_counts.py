"""Document token length distributions and truncation statistics for any context limit.

Documents are counted by exact token length, and only those counts are shuffled. All statistics are
derived from suffix sums over that histogram, without rescanning the texts. All results are exact.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.llm import corpus
from mansard.llm.batches import make_kernel_udf, text_of
from mansard.llm.bpe import BYTE_BPE, Vocabulary
from mansard.operators.ordering import cumulative_frame, unbounded_frame
from mansard.operators.skew import lookup_join
from mansard.sources.scratch import materialize

# Suffix sums are computed within blocks of this many lengths, then offset using per-block totals.
_LENGTHS_PER_BLOCK = 64


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 if the text is null or empty."""
    count_udf = make_kernel_udf(docs.sparkSession, vocabulary.encoder.count, "long")
    return docs.withColumn("n_tokens", count_udf(text_of(text)))


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", by: str | None = None
) -> DataFrame:
    """Return the document count ``n_docs`` for each ``subset`` and token length ``n_tokens``.

    ``subset`` is the value of the ``by`` column (including null), or ``all`` if ``by`` is omitted.
    Within a subset, ``docs_at_least`` counts documents of at least that length and
    ``tokens_at_least`` sums their tokens. ``total_docs`` and ``total_tokens`` are subset totals.

    Every row is counted, including duplicates; null or empty texts have length 0. Other input
    columns are ignored and dropped. Empty input returns an empty histogram.
    """
    subset = F.col(quoted(by)) if by else F.lit("all")
    texts = docs.select(subset.alias("subset"), text_of(text).alias("text"))
    grouped = count_tokens(texts, vocabulary).groupBy("subset", "n_tokens")
    return _with_suffix_sums(materialize(grouped.agg(F.count("*").alias("n_docs"))))


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    histogram = histogram.selectExpr(
        "*",
        f"n_tokens div {_LENGTHS_PER_BLOCK} AS block",
        "n_tokens * n_docs AS tokens",
    )
    subset_window = Window.partitionBy("subset").orderBy(F.desc("block"))
    block_window = cumulative_frame(
        Window.partitionBy("subset", "block").orderBy(F.desc("n_tokens"))
    )
    block_offsets = (
        histogram.groupBy("subset", "block")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("tokens").alias("tokens"))
        .select(
            "subset",
            "block",
            (
                F.sum("n_docs").over(cumulative_frame(subset_window)) - F.col("n_docs")
            ).alias("docs_above"),
            (
                F.sum("tokens").over(cumulative_frame(subset_window)) - F.col("tokens")
            ).alias("tokens_above"),
            F.sum("n_docs").over(unbounded_frame(subset_window)).alias("total_docs"),
            F.sum("tokens").over(unbounded_frame(subset_window)).alias("total_tokens"),
        )
    )
    return lookup_join(
        histogram, block_offsets, ["subset", "block"], store=False
    ).select(
        "subset",
        "n_tokens",
        "n_docs",
        (F.col("docs_above") + F.sum("n_docs").over(block_window)).alias(
            "docs_at_least"
        ),
        (F.col("tokens_above") + F.sum("tokens").over(block_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
    )


def _cumulative_doc_count() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")


def _tokens_over_limit(limit: Column) -> Column:
    """Count the tokens beyond ``limit`` in documents of at least the histogram row's length."""
    return F.col("tokens_at_least") - limit * F.col("docs_at_least")


def totals(histogram: DataFrame) -> DataFrame:
    """Return ``total_docs`` and ``total_tokens`` for each subset."""
    min_length_rows = histogram.filter(F.col("docs_at_least") == F.col("total_docs"))
    return min_length_rows.select("subset", "total_docs", "total_tokens")


def quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantiles of token length for each subset.

    For each probability from 0 to 1, returned as ``share``, ``n_tokens`` is the smallest length
    that covers at least that fraction of the documents.
    """
    decimal_probs = F.lit([str(Decimal(str(p))) for p in probabilities]).cast(
        "array<decimal(16, 15)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    return (
        histogram.withColumn("share", F.explode(decimal_probs))
        .filter(
            (rank > _cumulative_doc_count() - F.col("n_docs"))
            & (rank <= _cumulative_doc_count())
        )
        .select("subset", F.col("share").cast("double"), "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents and lost and kept tokens for each subset and ``context_limit``."""
    limit = F.col("context_limit")

    def max_above_limit(value: Column) -> Column:
        return F.max(F.when(F.col("n_tokens") > limit, value).otherwise(0))

    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy("subset", "context_limit")
        .agg(
            max_above_limit(F.col("docs_at_least")).alias("docs_cut"),
            max_above_limit(_tokens_over_limit(limit)).alias("tokens_lost"),
            (F.max("total_tokens") - max_above_limit(_tokens_over_limit(limit))).alias(
                "tokens_kept"
            ),
        )
    )


def token_length_report(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_BPE
) -> DataFrame:
    """Report each document length, its quantile and the effect of truncating to that length."""
    histogram = length_histogram(
        corpus.read_documents(spark, data_dir), Vocabulary(tokenizer)
    )
    return histogram.drop("subset").withColumns(
        {
            "quantile": _cumulative_doc_count() / F.col("total_docs"),
            "docs_cut": F.col("docs_at_least") - F.col("n_docs"),
            "tokens_kept": F.col("total_tokens")
            - _tokens_over_limit(F.col("n_tokens")),
        }
    )
