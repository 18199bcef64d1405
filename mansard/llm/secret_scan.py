"""Detect and redact credentials in text using only built-in Spark functions.

A high-recall regex extracts candidates. A random forest then filters out false positives based on
length, character transitions, dictionary coverage, file path and surrounding words. The forest is
evaluated as a SQL expression on the candidates within each row, so no shuffle is needed.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.llm import corpus
from mansard.llm.batches import text_of, unique_column_name
from mansard.llm.forest import Forest
from mansard.llm.secret_examples import generate_synthetic_findings
from mansard.llm.secret_features import CANDIDATE_PATTERN, features
from mansard.llm.spans import let, running_totals
from mansard.sources.scratch import materialize, get_write_metrics, release

MASK = "[secret]"

_CONTEXT_CHARS = 48
_FINDING_COLUMNS = ("path", "before", "value", "after")


def fit_secret_model(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 10,
    max_findings: int = 200_000,
) -> Forest:
    """Train a random forest on :func:`list_candidates` output labelled with ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Rows with a null label or value are dropped,
    and ``ValueError`` is raised if none remain.
    """
    labelled = findings.dropna(subset=["value", "is_secret"])
    sample = labelled.orderBy(F.xxhash64(*_FINDING_COLUMNS, "is_secret")).limit(
        max_findings
    )
    feature_vector = features(*map(text_of, _FINDING_COLUMNS)).alias("features")
    examples = materialize(
        sample.select(feature_vector, F.col("is_secret").alias("label"))
    )
    if not get_write_metrics(examples).n_rows:
        raise ValueError("There are no labelled findings to train on")
    forest = Forest.fit(examples, n_trees, max_depth)
    release(examples)
    return forest


@lru_cache(maxsize=1)
def starter_model(spark: SparkSession) -> Forest:
    """Return a model trained once per session on the library's synthetic findings."""
    return fit_secret_model(generate_synthetic_findings(spark))


def list_candidates(
    docs: DataFrame, text: str = "text", path: str | None = None
) -> DataFrame:
    """Return one row per candidate for review: ``path``, ``before``, ``value`` and ``after``."""
    candidates = let(_pieces(text_of(text)), _build_candidates)
    return docs.select(_path(path).alias("path"), F.inline(candidates))


def scan_secrets(
    docs: DataFrame,
    model: Forest,
    text: str = "text",
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets`` and the ``redacted`` text.

    A candidate is a secret if the fraction of trees voting for it is at least ``min_score``. Each
    secret has that ``score``, a ``start`` (zero-based character offset) and a ``length``, and is
    replaced with ``[secret]`` in the redacted text. ``path`` optionally names a file path column.

    Texts are scanned in full and rows are scored independently, so duplicates get identical
    results. Null or empty texts have no candidates and are unchanged; a null path is treated as
    unknown. Empty input returns no rows. Existing columns with an output name are overwritten.
    """
    scored, pieces_col, scores_col = _judged(docs, model, text, path)
    results = {
        "n_candidates": F.array_size(scores_col).cast("long"),
        "secrets": _select_secrets(F.col(pieces_col), F.col(scores_col), min_score),
        "redacted": _redact_text(F.col(pieces_col), F.col(scores_col), min_score),
    }
    return scored.withColumns(results).drop(pieces_col, scores_col)


def redact_secrets(
    docs: DataFrame,
    model: Forest,
    text: str = "text",
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Redact the text column as in :func:`scan_secrets`, without adding any columns."""
    scored, pieces_col, scores_col = _judged(docs, model, text, path)
    redacted = _redact_text(F.col(pieces_col), F.col(scores_col), min_score)
    return scored.withColumn(text, redacted).drop(pieces_col, scores_col)


def _path(column: str | None) -> Column:
    return text_of(column) if column else F.lit("")


def _pieces(text: Column) -> Column:
    """Split a text into its n candidate ``values`` and the n + 1 ``gaps`` around them."""

    def with_gaps(values: Column) -> Column:
        gaps = F.when(
            F.array_size(values) > 0, F.split(text, CANDIDATE_PATTERN)
        ).otherwise(F.array(text))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return let(
        F.coalesce(F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), F.array()),
        with_gaps,
    )


def _build_candidates(pieces: Column) -> Column:
    values = pieces["values"]
    gaps = pieces["gaps"]
    context_chars = F.lit(_CONTEXT_CHARS)

    def with_context(value: Column, index: Column) -> Column:
        before = F.right(
            F.concat_ws("", F.get(values, index - 1), gaps[index]), context_chars
        )
        after = F.left(gaps[index + 1], context_chars)
        return F.struct(
            before.alias("before"), value.alias("value"), after.alias("after")
        )

    return F.transform(values, with_context)


def _judged(
    docs: DataFrame, model: Forest, text: str, path: str | None
) -> tuple[DataFrame, str, str]:
    """Add the split text and candidate scores. Return the DataFrame and both new column names."""
    pieces_col = unique_column_name(docs, "_pieces")
    scores_col = unique_column_name(docs, "_scores")
    feature_vectors = F.transform(
        _build_candidates(F.col(pieces_col)),
        lambda candidate: features(
            _path(path), candidate["before"], candidate["value"], candidate["after"]
        ),
    )
    scores = F.expr(
        f"transform({quoted(scores_col)}, found -> {model.share_sql('found')})"
    )
    featurized = docs.withColumn(pieces_col, _pieces(text_of(text))).withColumn(
        scores_col, feature_vectors
    )
    return featurized.withColumn(scores_col, scores), pieces_col, scores_col


def _select_secrets(pieces: Column, scores: Column, min_score: float) -> Column:
    values, gaps = pieces["values"], pieces["gaps"]
    ends = running_totals(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    )

    def build_span(end: Column, index: Column) -> Column:
        length = F.length(values[index]).cast("long")
        start, score = end - length, scores[index]
        return F.struct(
            start.alias("start"), length.alias("length"), score.alias("score")
        )

    return F.filter(
        F.transform(ends, build_span), lambda span: span["score"] >= min_score
    )


def _redact_text(pieces: Column, scores: Column, min_score: float) -> Column:
    values, gaps = pieces["values"], pieces["gaps"]
    masked = F.zip_with(
        values,
        scores,
        lambda value, score: F.when(score >= min_score, MASK).otherwise(value),
    )
    redacted = F.array_join(
        F.zip_with(gaps, masked, lambda gap, value: F.concat_ws("", gap, value)), ""
    )
    return F.when(F.array_size(values) > 0, redacted).otherwise(gaps[0])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""
    docs = corpus.read_documents(spark, data_dir)
    return scan_secrets(docs, starter_model(spark), path="source").select(
        "doc_id",
        "n_candidates",
        F.array_size("secrets").cast("long").alias("n_secrets"),
        F.to_json("secrets").alias("secrets"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )
