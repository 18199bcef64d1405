"""Cluster near-duplicate documents and keep one document per cluster.

A single pass computes a SuperMinHash signature for each document and splits it into LSH bands. Only
documents that share a band are read again, to verify each candidate pair on the full shingle sets;
see :mod:`mansard.llm.near_copies`.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from mansard.functions.cells import quoted
from mansard.llm import corpus
from mansard.llm.batches import (
    make_kernel_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from mansard.llm.kernels.signatures import Banding, describe_texts
from mansard.llm.near_copies import SIGNATURE_SCHEMA, Similarity, with_components
from mansard.operators.ordering import top_per_group
from mansard.operators.skew import lookup_join
from mansard.sources.scratch import materialize, get_write_metrics

SIGNATURE_SLOTS = 256


def integer_id(docs: DataFrame, doc_id: str) -> Column:
    """Cast the document id column to long, raising ``TypeError`` if it is not an integer column."""
    column = F.col(quoted(doc_id))
    if not isinstance(docs.select(column).schema[0].dataType, (IntegralType, NullType)):
        raise TypeError(f"{doc_id} must be an integer column")
    return column.cast("long")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component of similar documents. The
    document with that id is marked ``kept``. Texts are compared in full, regardless of length.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing;
    they have a null component and are kept. Rows that share an id are treated as one document with
    the matches of all their texts. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        integer_id(docs, doc_id).alias("node"), text_of(text).alias("text")
    )
    banding = Banding.tuned(similarity.threshold, similarity.max_miss, SIGNATURE_SLOTS)
    kernel = partial(
        describe_texts, shingle_words=similarity.shingle_words, banding=banding
    )
    signature = make_kernel_udf(docs.sparkSession, kernel, SIGNATURE_SCHEMA)("text")
    signatures = materialize(with_struct_fields(texts, signature).drop("text"))

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        return lookup_join(texts, nodes, ["node"], "left_semi", store=False)

    return with_components(signatures, fetch_texts, similarity).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: Similarity = Similarity(),
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`.

    All input columns are preserved, regardless of their names. If several rows share a kept id, one
    row whose text sorts first is retained. Rows with a null id are always retained.
    """
    key_col, kept_col, rank_col = (
        unique_column_name(docs, name) for name in ("_key", "_kept", "_rank")
    )
    duplicate_ids = materialize(
        near_duplicate_groups(docs, doc_id, text, similarity)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .select(F.col("doc_id").alias(key_col), F.col("kept").alias(kept_col)),
        repeated=F.col(kept_col),
    )
    keyed = docs.withColumn(key_col, integer_id(docs, doc_id))
    flagged = lookup_join(keyed, duplicate_ids, [key_col], "left", store=False)
    deduplicated = flagged.filter(F.col(kept_col).isNull())
    if get_write_metrics(duplicate_ids).counts["repeated"]:
        order_by = [text_of(text).asc_nulls_last()]
        deduplicated = deduplicated.union(
            top_per_group(
                flagged.filter(kept_col), [key_col], order_by, 1, rank_col
            ).drop(rank_col)
        )
    return deduplicated.drop(key_col, kept_col)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using word bigrams, and whether it is kept."""
    docs = corpus.read_documents(spark, data_dir)
    return near_duplicate_groups(docs, similarity=Similarity(shingle_words=2))
