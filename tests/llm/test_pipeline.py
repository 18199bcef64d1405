import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mansard.llm import corpus
from mansard.llm.bpe import BYTE_BPE
from mansard.sources.literals import create_small_dataframe
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    replace_random_words,
    write_corpus,
)
from tests.llm.test_bpe import library

BENCHMARK_ITEM = generate_text("item", 15)

# Fake credential, used only for testing.
LEAKED_SECRET = 'token = "3f9c1d7e5b2a8c4f6e0d9b1a7c3e5f2d8b4a6c0e"'


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(40)]
    unknown_language_text = generate_text("foreign", 200, "אבגדהוז")
    filler = generate_text("own", 100)
    dirty_texts = [
        None,
        "12 34",
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 2),
        BENCHMARK_ITEM,
        f"{filler} {BENCHMARK_ITEM}\n{LEAKED_SECRET}",
    ]
    # Document 5 is in the 25% held-out split, so the language model is not trained on it.
    texts = [*clean_texts[:5], unknown_language_text, *clean_texts[5:], *dirty_texts]
    corpus_pipeline.main(
        [write_corpus(tmp_path, texts, [BENCHMARK_ITEM]), f"{tmp_path}/tokens"]
    )
    rows = collect_sorted(spark.read.parquet(f"{tmp_path}/tokens"))

    decoded = [library(BYTE_BPE).decode(row["token_ids"]) for row in rows]
    assert decoded == [*clean_texts, f'{filler} [removed]\ntoken = "[secret]"']
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = write_corpus(tmp_path, [], [BENCHMARK_ITEM])
    dirty_text = f"{generate_text('long', 40_000)} {BENCHMARK_ITEM} {LEAKED_SECRET}"
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, "web", 5),
        *[(20, dirty_text, None, "web", len(dirty_text))] * 2,
    ]
    conflicting_columns = [
        "doc",
        "rejected",
        "kept",
        "spans",
        "secrets",
        "token_ids",
        "_length",
        "_value",
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    result_df = stage(spark, docs_df, data_dir)
    result_rows = collect_sorted(result_df)

    n_dropped = {"language_id": 4, "near_dedup": 2}.get(name, 0)
    assert len(result_rows) == len(rows) - n_dropped
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes
        assert {
            row[column] for row in result_rows for column in conflicting_columns
        } == {"mine"}
        assert all(
            row["n_chars"] in (None, len(row["text"] or "")) for row in result_rows
        )
    assert (
        stage(spark, corpus.read_documents(spark, data_dir), data_dir).collect() == []
    )
