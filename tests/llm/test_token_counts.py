import numpy as np
from pyspark.sql import functions as F

from mansard.llm.bpe import BYTE_BPE
from mansard.llm.token_counts import (
    length_histogram,
    quantiles,
    token_length_report,
    totals,
    truncated_totals,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_column,
    create_documents_df,
    write_corpus,
)
from tests.llm.test_bpe import reference_token_ids, vocabulary


def reference_token_counts(texts: list) -> np.ndarray:
    return np.array([len(ids) for ids in reference_token_ids(BYTE_BPE, texts)])


def test_report_matches_reference_token_counts(spark, sample_dir, tmp_path):
    texts = [
        *read_column(sample_dir)[:300],
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
    ]
    lengths = reference_token_counts(texts)
    expected = [
        (
            limit,
            (lengths == limit).sum(),
            (lengths >= limit).sum(),
            lengths[lengths >= limit].sum(),
            len(lengths),
            lengths.sum(),
            float((lengths <= limit).mean()),
            (lengths > limit).sum(),
            np.minimum(lengths, limit).sum(),
        )
        for limit in np.unique(lengths)
    ]
    assert_rows_equal(
        token_length_report(spark, write_corpus(tmp_path, texts)), expected
    )


def test_totals_quantiles_and_truncation_per_subset(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(i, i**2) for i in range(90))]
    subset_col = F.when(F.col("doc_id") % 2 == 0, "even")
    docs = create_documents_df(spark, texts).withColumns(
        {"half": subset_col, "n_tokens": F.lit(-1), "subset": subset_col}
    )
    histogram = length_histogram(docs, vocabulary(BYTE_BPE), by="half")
    subsets = {
        "even": np.sort(reference_token_counts(texts[::2])),
        None: np.sort(reference_token_counts(texts[1::2])),
    }

    assert_rows_equal(
        totals(histogram),
        [(name, 50, lengths.sum()) for name, lengths in subsets.items()],
    )
    ranks = {0.0: 1, 0.14: 7, 0.5: 25, 0.99: 50, 1.0: 50}
    assert_rows_equal(
        quantiles(histogram, list(ranks)),
        [
            (name, q, lengths[ranks[q] - 1])
            for name, lengths in subsets.items()
            for q in ranks
        ],
    )
    limits = [0, 1, 100, 4096, 10**9]
    assert_rows_equal(
        truncated_totals(histogram, limits),
        [
            (
                name,
                limit,
                (lengths > limit).sum(),
                (lengths - truncated_lengths).sum(),
                truncated_lengths.sum(),
            )
            for name, lengths in subsets.items()
            for limit in limits
            for truncated_lengths in [np.minimum(lengths, limit)]
        ],
    )


def test_empty_input_returns_empty_histogram(spark):
    assert (
        length_histogram(create_documents_df(spark, []), vocabulary(BYTE_BPE)).collect()
        == []
    )
