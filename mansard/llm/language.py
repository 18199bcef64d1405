"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of the character 1-, 2- and 3-grams of
its words. Each language is clustered into several centroids, so that different scripts or registers
are not averaged together. The centroid with the highest cosine similarity gives the prediction,
which is rejected if that similarity is too low.
"""

from dataclasses import replace
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.batches import (
    make_kernel_udf,
    text_of,
    with_struct_fields,
    with_derived_columns,
)
from mansard.llm.kernels import centroids
from mansard.llm.kernels.centroids import (
    N_FEATURES,
    N_SIZE_CLASSES,
    LanguageModel,
    TfidfVectorizer,
)
from mansard.operators.ordering import top_per_group

UNDETERMINED = "und"

# Keeps the model under 256 MB; fitting collects only a few rows per centroid.
MAX_CENTROIDS = 1000

_MIN_TEXTS_PER_CENTROID = 10
_PREDICTION_SCHEMA = (
    "lang string, cosine double, rejected boolean, centroid long, size_class int"
)

_character_kinds = cache(centroids.character_kinds)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
    min_cosine_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains a letter, including duplicates.

    Centroids are fitted on a deterministic sample of up to ``max_texts_per_language`` distinct
    texts. IDF weights and rejection thresholds use all rows. Short texts score low against every
    centroid, so a text is rejected only if its cosine similarity is below ``min_cosine_ratio``
    times the mean for training texts of the same language and size. If there are no usable rows,
    the model has no languages.
    """
    train_df = docs.select(text_of(text).alias("text"), text_of(lang).alias("lang"))
    train_df = train_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    max_languages = MAX_CENTROIDS // centroids_per_language
    count_exprs = F.count("*").alias("n_rows"), F.approx_count_distinct("text").alias(
        "n_texts"
    )
    lang_counts = (
        train_df.groupBy("lang")
        .agg(*count_exprs)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer centroids for each"
        )

    vectorizer = _fit_vectorizer(train_df, sum(row["n_rows"] for row in lang_counts))
    n_texts = {row["lang"]: row["n_texts"] for row in lang_counts}
    sample_df = _sample_texts(train_df, n_texts, max_texts_per_language)
    model = _fit_centroids(sample_df, vectorizer, centroids_per_language)
    return (
        _calibrate_model(model, train_df, min_cosine_ratio)
        if model.languages
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its cosine ``score`` and a ``rejected`` flag.

    Predictions depend only on the full text, so duplicates get identical results. Ties are broken
    by language sort order. Null texts and texts without letters are labelled ``und``, score 0 and
    are rejected. A model with no languages labels all other texts ``und`` too, but accepts them.
    Empty input yields empty output, and existing columns with the output names are overwritten.
    """
    return with_derived_columns(
        docs,
        make_kernel_udf(docs.sparkSession, model, _PREDICTION_SCHEMA)(text_of(text)),
        lambda prediction: {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
            "score": prediction["cosine"],
            "rejected": prediction["rejected"],
        },
    )


def _fit_vectorizer(train_df: DataFrame, n_texts: int) -> TfidfVectorizer:
    count_features = partial(centroids.document_frequencies, kinds=_character_kinds())
    feature_counts = (
        train_df.select("text")
        .mapInArrow(count_features, "feature long, n_texts long")
        .groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(N_FEATURES)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts[
        "n_texts"
    ].to_numpy()
    idf = np.log((1 + n_texts) / (1 + doc_freqs)) + 1
    return TfidfVectorizer(_character_kinds(), idf.astype(np.float32))


def _sample_texts(
    train_df: DataFrame, counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample each language's lowest-hash distinct texts, shuffling only about twice that many."""
    lang_count = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit(list(counts.values())).cast("array<long>"),
    )[F.col("lang")]
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates = train_df.where(
        uniform_hash * lang_count <= 2 * max_texts + 20
    ).distinct()
    return top_per_group(candidates, ["lang"], [uniform_hash], max_texts, "rank")


def _fit_centroids(
    sample_df: DataFrame, vectorizer: TfidfVectorizer, n_clusters: int
) -> LanguageModel:
    vector_schema = "features array<int>, weights array<float>"
    vector = make_kernel_udf(sample_df.sparkSession, vectorizer, vector_schema)("text")
    fitted = (
        with_struct_fields(sample_df, vector)
        .where(F.array_size("features") > 0)
        .drop("text")
        .groupBy("lang")
        .applyInArrow(
            lambda group: centroids.fit_spherical_kmeans(
                group, n_clusters, _MIN_TEXTS_PER_CENTROID
            ),
            "lang string, number long, centroid array<float>",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("number", "ascending")])
    )
    matrix = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    thresholds = np.zeros((len(matrix), N_SIZE_CLASSES))
    return LanguageModel(vectorizer, fitted["lang"].to_pylist(), matrix, thresholds)


def _calibrate_model(
    model: LanguageModel, train_df: DataFrame, min_ratio: float
) -> LanguageModel:
    """Set the rejection thresholds and drop centroids formed from mislabelled texts."""
    prediction = make_kernel_udf(train_df.sparkSession, model, _PREDICTION_SCHEMA)(
        "text"
    )
    is_correct = F.col("lang") == F.col("nearest.lang")
    stats = (
        train_df.withColumn("nearest", prediction)
        .groupBy(
            "nearest.lang",
            "nearest.centroid",
            "nearest.size_class",
            is_correct.alias("agrees"),
        )
        .agg(F.count("*").alias("n_texts"), F.sum("nearest.cosine").alias("cosines"))
        .dropna()
        .toArrow()
        .to_pandas()
    )
    thresholds = model.floors.copy()
    for lang, lang_stats in stats[stats["agrees"]].groupby("lang"):
        sums = lang_stats.groupby("size_class")[["cosines", "n_texts"]].sum()
        means = np.interp(
            range(N_SIZE_CLASSES),
            [0, *sums.index],
            [0, *(sums["cosines"] / sums["n_texts"])],
        )
        thresholds[np.array(model.languages) == lang] = min_ratio * means
    reliable_ids = _select_reliable_centroids(model.languages, stats)
    languages = [model.languages[i] for i in reliable_ids]
    return replace(
        model,
        languages=languages,
        centroids=model.centroids[reliable_ids],
        floors=thresholds[reliable_ids],
    )


def _select_reliable_centroids(languages: list[str], stats: pd.DataFrame) -> np.ndarray:
    """Return indices of centroids with mostly correct predictions, plus each language's best."""
    votes = stats["n_texts"].where(stats["agrees"], -stats["n_texts"])
    margin = pd.Series(np.bincount(stats["centroid"], votes, len(languages)))
    return np.flatnonzero(
        (margin > 0) | (margin == margin.groupby(languages).transform("max"))
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 25% test split."""
    return (F.crc32(text_of(doc_id)) % 4).eqNullSafe(2)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split only."""
    docs = corpus.read_documents(spark, data_dir)
    model = fit_language_model(docs.where(~is_held_out()))
    return identify_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
