import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.language import (
    fit_language_model,
    identify_language,
    is_held_out,
    language_report,
)
from mansard.sources.literals import create_small_dataframe
from tests.llm.corpora import (
    collect_sorted,
    generate_text,
    read_column,
    create_documents_df,
)

# Synthetic languages with disjoint alphabets. The last language uses two scripts.
ALPHABETS = [("aa", "aeiklmn"), ("bb", "ouprstv"), ("cc", "абвгдеж"), ("cc", "αβγδεζη")]


def create_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 3 + n, alphabet), lang)
        for n in range(60)
        for lang, alphabet in ALPHABETS
    ]
    mislabelled_rows = [(generate_text(-n, 50, "aeiklmn"), "bb") for n in range(1, 6)]
    invalid_rows = [(None, "dd"), ("12 !", "dd"), ("unlabelled", None)]
    train_df = create_labelled_df(spark, rows + mislabelled_rows + invalid_rows)
    return fit_language_model(train_df, max_texts_per_language=100)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = collect_sorted(language_report(spark, sample_dir))
    true_labels = read_column(sample_dir, column="lang")
    held_out = [row for row in rows if row["held_out"]]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out]) < 0.02
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    docs_df = corpus.read_documents(spark, sample_dir)
    masked_columns = {
        "lang": F.when(is_held_out(), "xx").otherwise(F.col("lang")),
        "source": F.lit("s"),
    }
    docs_df.withColumns(masked_columns).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = collect_sorted(language_report(spark, sample_dir))
    assert collect_sorted(language_report(spark, str(tmp_path))) == expected


def test_vectors_are_normalised_tf_idf_of_within_word_ngrams(model):
    vectors, _ = model.vectorizer.vectors(pa.array(["Ab, ab1 AB", "ab", None]))
    repeated_weights, single_weights = np.split(vectors.weights, vectors.offsets[1:3])[
        :2
    ]
    idf = model.vectorizer.idf[vectors.features[:6]]
    assert vectors.offsets.tolist() == [0, 6, 12, 12]
    assert repeated_weights == pytest.approx(
        idf / np.linalg.norm(idf)
    ) and single_weights == pytest.approx(repeated_weights)


def test_fits_centroid_per_script_and_rejects_unseen_script(spark, model):
    texts = [generate_text("new", 40, alphabet) for _, alphabet in ALPHABETS]
    texts += [
        generate_text("long", 400_000, "ouprstv"),
        generate_text("foreign", 40, "אבגדהוז"),
    ]
    *known_rows, unknown_row = collect_sorted(
        identify_language(create_documents_df(spark, texts), model)
    )
    assert [row["lang_pred"] for row in known_rows] == ["aa", "bb", "cc", "cc", "bb"]
    assert all(row["score"] > 0.7 and not row["rejected"] for row in known_rows)
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in {"aa", "bb", "cc"}


def test_handles_non_alphabetic_text_conflicting_columns_and_empty_input(spark, model):
    docs_df = create_documents_df(spark, [None, "", "12 ?! 🌱", "́"]).withColumn(
        "score", F.lit("mine")
    )
    predictions = {
        (row["lang_pred"], row["score"], row["rejected"])
        for row in collect_sorted(identify_language(docs_df, model))
    }
    assert predictions == {("und", 0.0, True)}
    assert identify_language(create_documents_df(spark, []), model).collect() == []


def test_duplicate_texts_do_not_dominate_training_sample(spark):
    distinct_rows = [(generate_text(seed, 30, "aeiklmn"), "aa") for seed in range(20)]
    rows = [*distinct_rows, *[("ouprstv", "aa")] * 3000, *[("абвгдеж", "bb")] * 3000]
    trained_model = fit_language_model(
        create_labelled_df(spark, rows), max_texts_per_language=30
    )
    predictions = collect_sorted(
        identify_language(
            create_documents_df(spark, [distinct_rows[0][0], "абвгдеж"]), trained_model
        )
    )
    assert [(row["lang_pred"], row["score"] > 0.6) for row in predictions] == [
        ("aa", True),
        ("bb", True),
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("same", "zz"), ("same", "aa"), ("same", "zz")])
    )
    assert (
        collect_sorted(
            identify_language(create_documents_df(spark, ["same"]), tied_model)
        )[0]["lang_pred"]
        == "aa"
    )


def test_model_without_labels_rejects_only_non_alphabetic_text(spark):
    empty_model = fit_language_model(create_labelled_df(spark, [("text", None)]))
    rows = collect_sorted(
        identify_language(create_documents_df(spark, ["text", None]), empty_model)
    )
    assert [(row["lang_pred"], row["rejected"]) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
