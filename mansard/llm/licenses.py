"""Detect licence notices in texts, even when reflowed, filled in or slightly reworded.

All templates are compiled into one word-level generalised suffix automaton. Tasks stream each text
through it to find the longest match ending at each word, then chain long matches that appear in the
same order in the text and a template. Case, punctuation and comment markers are ignored. No shuffle
is required.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.batches import make_kernel_udf, text_of, with_struct_fields
from mansard.llm.kernels.licenses import LicenseScanner, Template
from mansard.llm.license_templates import BASE_PHRASES, TEMPLATES

_SCAN_SCHEMA = """n_words long, findings array<struct<
    first_word long, end_word long, template string, label string, coverage double>>"""


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    max_phrase_words: int = 10,
    min_match_words: int = 3,
    max_gap_words: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and an ordered array of licence ``findings`` for each text.

    Each finding has a ``template`` and its ``label``, a span from ``first_word`` (zero-based) up to
    ``end_word``, and ``coverage``: the fraction of the template's words matched in that span.

    Templates of up to ``max_phrase_words`` words must match exactly, and every occurrence is
    reported. Longer templates are reported where matches of at least ``min_match_words``, at most
    ``max_gap_words`` apart in the text, reach ``min_coverage``. Overlaps are resolved by highest
    coverage, with ties broken by position and then name.

    Null or empty texts have no words and no findings. Texts are scanned in full regardless of
    length, and rows are processed independently, so duplicates get identical results. Empty input
    yields empty output, and existing columns with the output names are overwritten.
    """
    scanner = LicenseScanner(
        templates, max_phrase_words, min_match_words, max_gap_words, min_coverage
    )
    return with_struct_fields(
        docs, make_kernel_udf(docs.sparkSession, scanner, _SCAN_SCHEMA)(text_of(text))
    )


def _format_labels(findings: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(findings["label"])), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected licences and base phrase positions for each document."""
    findings = F.col("findings")
    base_names = [phrase.name for phrase in BASE_PHRASES]
    base_findings = F.filter(
        findings, lambda finding: finding["template"].isin(base_names)
    )
    return scan_licenses(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.array_size(base_findings).cast("long").alias("n_base"),
        F.array_min(base_findings["first_word"]).alias("first_word"),
        F.array_max(base_findings["first_word"]).alias("last_word"),
        _format_labels(base_findings).alias("base_labels"),
        _format_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["coverage"]), F.lit(0.0)).alias("score"),
    )
