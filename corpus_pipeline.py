"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns and update ``n_chars`` when they modify the text. Each stage's
output is materialized as Parquet on shared storage before the next stage reads it.

The first stage drops documents whose text is null or contains no letters. Later stages pass null
text through, and the last encodes it as an empty token list. Empty input produces empty output.
Duplicate rows are removed in the second stage, and extra columns of any name are preserved until
the last stage.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import bpe, corpus, language
from mansard.llm.batches import unique_column_name
from mansard.llm.decontamination import decontaminate
from mansard.llm.near_dedup import drop_near_duplicates
from mansard.llm.secret_scan import redact_secrets, starter_model
from mansard.session import build_session
from mansard.sources.scratch import release, materialize_scoped


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language labelled in the corpus."""
    model = language.fit_language_model(docs.filter(~language.is_held_out()))
    nested_df = docs.select(F.struct("*").alias("doc"), "text")
    return (
        language.identify_language(nested_df, model)
        .filter("NOT rejected")
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match a benchmark item and drop mostly contaminated documents."""
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, corpus.read_benchmark(spark, sf_dir))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text."""
    return _apply_text_transform(
        docs, lambda df: redact_secrets(df, starter_model(spark), path="source")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with ``token_ids``; ``round_trips`` is true if they decode to the original."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary(bpe.BYTE_BPE)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and update ``n_chars`` for rows whose text length changed."""
    old_length_col = unique_column_name(docs, "_length")
    length = F.length("text").cast("long")
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing intermediate results."""
    docs = corpus.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_scoped(spark, stage, spark, docs, sf_dir)
        release(previous_df)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir")
    options = parser.parse_args(argv)
    run(build_session(), options.data_dir).write.parquet(options.out_dir)


if __name__ == "__main__":
    main()
