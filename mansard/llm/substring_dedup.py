"""Deduplicate substrings by removing passages that already appear in an earlier document.

Paragraphs get MinHash signatures with LSH bands tuned for recall. Candidate pairs are verified by
the exact Jaccard similarity of their shingles and clustered into connected components. Each
component is kept only in its first document.

Paragraph matching misses passages that are embedded in dissimilar paragraphs or cross line breaks.
To catch these, each sliding window of ``min_words`` words is also represented by its min-hash
excerpt, and identical excerpts form a component in the same way.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.batches import (
    Kernel,
    make_kernel_udf,
    text_of,
    unique_column_name,
    with_derived_columns,
)
from mansard.llm.kernels import passages
from mansard.llm.kernels.signatures import Banding
from mansard.llm.near_copies import SIGNATURE_SCHEMA, Similarity, with_components
from mansard.llm.near_dedup import integer_id
from mansard.llm.spans import total, replace_spans
from mansard.operators.ordering import cumulative_frame
from mansard.operators.skew import lookup_join, with_hot_groups
from mansard.sources.scratch import materialize, release

SIGNATURE_SLOTS = 64

_SPAN_COLUMNS = ("doc_id", "version", "first_byte", "end_byte")


def repeated_spans(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return ``doc_id``, ``first_byte``, ``end_byte`` and ``first_doc_id`` for each duplicate span.

    Spans do not overlap and use zero-based UTF-8 byte offsets with an exclusive end.
    ``first_doc_id`` is the minimum id of any document containing part of the span. Two kinds of
    passage count as duplicates:

    - a paragraph (a line of at least ``min_words`` words) connected through similar paragraphs to
      one in a document with a lower id;
    - a sequence of at least ``min_words`` words that also appears in a document with a lower id.
      Excerpts are ``threshold * min_words`` words long, so by default at most 10 words remain at
      either end, and shared passages under 40 words are never removed. Excerpts are compared by
      64-bit digest.

    Matching ignores ASCII case and whitespace, and texts are processed in full. Passages repeated
    only within one document are not reported; rows that share an id are treated as one document.
    Rows with a null id or a null or short text have no spans.
    """
    texts = docs.select(
        integer_id(docs, doc_id).alias("doc_id"), text_of(text).alias("text")
    )
    return _find_duplicate_spans(texts, min_words, similarity).drop("version")


def drop_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Remove the :func:`repeated_spans` from each text and list them in ``removed_spans``.

    Every row is returned, even if its text becomes empty. Null texts remain null.
    """
    key_col = unique_column_name(docs, "_key")
    spans_col = unique_column_name(docs, "_found")
    id_expr = integer_id(docs, doc_id).alias("doc_id")
    span = F.struct("first_byte", "end_byte", "first_doc_id")
    spans = (
        _find_duplicate_spans(
            docs.select(id_expr, text_of(text).alias("text")), min_words, similarity
        )
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(span)).alias(spans_col))
        .select(F.struct("doc_id", "version").alias(key_col), spans_col)
    )
    keyed = docs.withColumn(
        key_col, F.struct(id_expr, F.hash(text_of(text)).alias("version"))
    )
    return with_derived_columns(
        lookup_join(keyed, spans, [key_col], "left", store=False),
        F.coalesce(spans_col, F.array()),
        lambda removed: {
            text: replace_spans(text_of(text), removed),
            "removed_spans": removed,
        },
    ).drop(key_col, spans_col)


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Find and merge duplicate spans. The ``version`` hash distinguishes texts that share an id."""
    texts = texts.dropna().withColumn("version", F.hash("text"))
    excerpt_spans = _find_duplicate_excerpts(texts, min_words, similarity)
    return _merge_spans(
        excerpt_spans.unionByName(
            _find_duplicate_paragraphs(texts, min_words, similarity)
        )
    )


def _extract_passages(texts: DataFrame, kernel: Kernel, fields: str) -> DataFrame:
    return_type = f"array<struct<first_byte int, end_byte int, {fields}>>"
    extracted = texts.withColumn(
        "units", make_kernel_udf(texts.sparkSession, kernel, return_type)("text")
    )
    return extracted.select("doc_id", "version", F.inline("units"))


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    kernel = partial(
        passages.paragraphs,
        min_words=min_words,
        shingle_words=similarity.shingle_words,
        banding=Banding.tuned(
            similarity.threshold, similarity.max_miss, SIGNATURE_SLOTS
        ),
    )
    paragraphs = _extract_passages(texts, kernel, SIGNATURE_SCHEMA)
    paragraphs = materialize(
        paragraphs.withColumn("node", F.monotonically_increasing_id())
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        offsets = (
            lookup_join(paragraphs, nodes, ["node"], "left_semi")
            .groupBy("doc_id", "version")
            .agg(
                F.collect_list(F.struct("node", "first_byte", "end_byte")).alias(
                    "places"
                )
            )
        )
        binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
        return lookup_join(
            binary_texts, offsets, ["doc_id", "version"], store=False
        ).selectExpr(
            """inline(transform(places, place -> struct(
                place.node AS node,
                substring(text, place.first_byte + 1, place.end_byte - place.first_byte) AS text
            )))"""
        )

    clustered = with_components(paragraphs, fetch_texts, similarity).select(
        "component", *_SPAN_COLUMNS
    )
    return _exclude_first_document(materialize(clustered), "component")


def _find_duplicate_excerpts(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Find excerpts that also appear in a document with a lower id.

    Excerpts are numerous, so they are shuffled only once, for a window function. Hot keys bypass
    the window and are handled separately.
    """
    excerpt_words = math.ceil(similarity.exact_threshold * min_words)
    kernel = partial(
        passages.excerpts, min_words=min_words, excerpt_words=excerpt_words
    )
    excerpts, hot_keys = with_hot_groups(
        _extract_passages(texts, kernel, "digest long"), ["digest"]
    )
    non_skewed, skewed = hot_keys.split(excerpts) if hot_keys else (excerpts, None)
    first_doc_id = F.min("doc_id").over(Window.partitionBy("digest"))
    duplicates = non_skewed.select(
        *_SPAN_COLUMNS, first_doc_id.alias("first_doc_id")
    ).filter("doc_id > first_doc_id")
    if hot_keys:
        duplicates = duplicates.unionByName(_exclude_first_document(skewed, "digest"))
    duplicates = materialize(duplicates)
    release(excerpts)
    return duplicates


def _exclude_first_document(spans: DataFrame, group_col: str) -> DataFrame:
    """Return the spans outside their group's first document, adding ``first_doc_id``.

    ``spans`` should already be materialized.
    """
    first_docs = (
        spans.groupBy(group_col)
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
        .filter("first_doc_id < last_doc_id")
    )
    duplicates = lookup_join(spans, first_docs, [group_col], store=False).filter(
        "doc_id > first_doc_id"
    )
    return duplicates.select(*_SPAN_COLUMNS, "first_doc_id")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window = Window.partitionBy("doc_id", "version").orderBy("first_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("doc_id", "version", "first_byte", "end_byte")
        .agg(F.min("first_doc_id").alias("first_doc_id"))
        .withColumn("follows_gap", F.col("first_byte") > prev_max_end)
        .withColumn("span", F.count_if("follows_gap").over(cumulative_frame(window)))
        .groupBy("doc_id", "version", "span")
        .agg(
            F.min("first_byte").alias("first_byte"),
            F.max("end_byte").alias("end_byte"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("span")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of spans and bytes removed."""
    spans = F.col("removed_spans")
    return drop_repeated_passages(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        (F.array_size(spans) > 0).alias("has_repeats"),
        F.array_size(spans).cast("long").alias("n_removed_spans"),
        total(F.transform(spans, lambda s: s["end_byte"] - s["first_byte"])).alias(
            "removed_bytes"
        ),
    )
