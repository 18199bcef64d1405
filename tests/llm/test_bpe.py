import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mansard.llm.bpe import (
    BYTE_BPE,
    WORD_BPE,
    Vocabulary,
    bpe_round_trip,
    decode,
    encode,
)
from mansard.sources.literals import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    collect_sorted,
    generate_words,
    generate_text,
    read_column,
    create_documents_df,
    write_corpus,
)

# Fragments whose boundaries are most likely to expose normalisation, splitting and merge bugs.
TEXT_FRAGMENTS = [
    *"aab e ÉéßİΣς×÷«» \n\n\t\r.,!?'sStT19\xa0\x85\x1ć̈中😀\0",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "the",
        "ing",
        "  ",
        "a" * 63,
    ],
]

vocabulary = cache(Vocabulary)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, texts: list) -> list[list[int]]:
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_on_edge_cases(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts.append("".join(generate_words("one long word", 20_000)))
    encoded = vocabulary(name).encoder(pa.array(texts))
    expected_ids = reference_token_ids(name, texts)
    assert encoded.to_pylist() == expected_ids
    expected_texts = [
        library(name).decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert vocabulary(name).decoder(encoded).to_pylist() == expected_texts


@settings(deadline=None, database=None, derandomize=True)
@given(
    name=st.sampled_from([WORD_BPE, BYTE_BPE]), texts=st.lists(st.text(), min_size=1)
)
def test_encode_matches_reference_on_arbitrary_unicode(name, texts):
    assert vocabulary(name).encoder(pa.array(texts)).to_pylist() == reference_token_ids(
        name, texts
    )


def test_verification_rejects_exactly_the_incorrect_speculative_merges():
    rules = vocabulary(WORD_BPE).encoder.rules
    symbols, offsets = rules.spell(
        [*generate_words(0, 3000, "aehinrst"), "aaaaaaa", "the", "!!!!!"]
    )
    speculative_ids = rules.speculate(symbols, offsets[:-1], offsets[1:])
    is_mismatch = (
        np.add.reduceat(
            speculative_ids != rules.merge_together(symbols, offsets), offsets[:-1]
        )
        > 0
    )
    assert 0.1 < is_mismatch.mean() < 0.9
    assert (
        rules.refuted(speculative_ids, offsets).tolist()
        == np.flatnonzero(is_mismatch).tolist()
    )


def test_report_digests_match_reference(spark, sample_dir, tmp_path):
    texts = [
        *read_column(sample_dir)[:200],
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library(WORD_BPE).decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in enumerate(reference_token_ids(WORD_BPE, texts))
    ]
    assert_rows_equal(bpe_round_trip(spark, write_corpus(tmp_path, texts)), expected)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_byte_level_bpe_round_trips_and_overwrites_conflicting_columns(spark, texts):
    docs_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["token_ids", "decoded"], F.lit(1))
    )
    rows = collect_sorted(
        decode(encode(docs_df, vocabulary(BYTE_BPE)), vocabulary(BYTE_BPE))
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark):
    partial_char_ids = reference_token_ids(BYTE_BPE, ["🌱"])[0][:1]
    rows = [(0, None), (1, [64, None, -1, 10**6, 65]), (2, partial_char_ids)]
    tokens_df = create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    decoded = [
        row["decoded"]
        for row in collect_sorted(decode(tokens_df, vocabulary(BYTE_BPE)))
    ]
    assert decoded == ["", "ab", "�"]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(tmp_path / "unsplit.json").encoder(pa.array(["text"]))
