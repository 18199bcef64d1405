import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mansard.llm.decontamination import (
    MatchLimits,
    benchmark_overlap,
    decontaminate,
    find_contamination,
)
from mansard.llm.kernels.automaton import SuffixAutomaton
from mansard.llm.kernels.words import ALPHANUMERIC, split_words
from mansard.sources.literals import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    sha256_hex,
    collect_sorted,
    generate_text,
    read_column,
    create_documents_df,
    word_ngrams,
    write_corpus,
)


def create_benchmark_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id long, text string")


def generate_small_vocab_texts(
    seed: int, n_texts: int, lengths: range, alphabet: str = "abc"
) -> list[str]:
    """Generate texts from a tiny vocabulary to produce overlapping and nested matches."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n_texts)
    ]


def brute_force_contamination(
    texts: list, items: list, limits: MatchLimits = MatchLimits()
) -> list[tuple]:
    """Return (word count, matched word count, item IDs) per text by looking up every n-gram."""
    ngram_index = {}
    for item_id, words in enumerate(map(alphanumeric_words, items)):
        size = min(limits.min_words, math.ceil(limits.min_coverage * len(words)))
        for ngram in word_ngrams(words, size):
            ngram_index.setdefault(ngram, set()).add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    results = []
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append((len(words), len(matched_positions), sorted(matched_item_ids)))
    return results


def test_automaton_finds_longest_match_at_each_position():
    sequences = generate_small_vocab_texts(0, 12, range(15))
    texts = generate_small_vocab_texts(1, 40, range(40), "aabbccd")
    automaton = SuffixAutomaton([text.encode().split() for text in sequences])
    matches = automaton.match(split_words(pa.array(texts), ALPHANUMERIC), min_length=1)
    expected_lengths = [
        max(
            size
            for size in range(end + 1)
            if any(
                " ".join(words[end - size : end]) in sequence for sequence in sequences
            )
        )
        for words in map(str.split, texts)
        for end in range(1, len(words) + 1)
    ]
    actual_lengths = dict(zip(matches.places.tolist(), matches.lengths.tolist()))
    assert actual_lengths == {
        position: length for position, length in enumerate(expected_lengths) if length
    }
    assert len(automaton.moves) <= 2 * len(" ".join(sequences).split())


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    items = [*read_column(sample_dir, "benchmark"), "SAME", "?!", None]
    texts = [
        *read_column(sample_dir),
        *EDGE_CASE_TEXTS,
        f"{generate_text('long', 150_000)} {items[3]}",
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_matched > 0,
        )
        for doc_id, (n_words, n_matched, item_ids) in enumerate(
            brute_force_contamination(texts, items)
        )
    ]
    assert sum(row[-1] for row in expected) > 20
    assert_rows_equal(
        benchmark_overlap(spark, write_corpus(tmp_path, texts, items)), expected
    )


@pytest.mark.parametrize(
    "limits",
    [MatchLimits(6), MatchLimits(6, block_bytes=150), MatchLimits(7, min_coverage=0.5)],
)
def test_finds_overlapping_and_nested_items_with_single_or_multiple_blocks(
    spark, limits
):
    items = generate_small_vocab_texts(2, 14, range(3, 16))
    texts = generate_small_vocab_texts(3, 120, range(60))
    contamination_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, enumerate(items)),
        limits=limits,
    )
    rows = [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted(contamination_df)
    ]
    assert rows == brute_force_contamination(texts, items, limits)


def test_redacts_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_text("item", 12)
    filler = generate_text("filler", 20)
    first_half = item[:30].rsplit(" ", 1)[0]
    second_half = item[item[:30].rindex(" ") + 1 :]
    texts = [
        f"é {filler}, {item.upper()}. Fin",
        item,
        f"{filler} {first_half} {item} {second_half}",
    ]
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (None, "unnamed item"), (2, None)]
    )
    docs_df = create_documents_df(
        spark, [*texts, f"an unnamed item {filler}", *EDGE_CASE_TEXTS]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["_found", "spans", "n_hit"], F.lit("mine"))
    )
    cleaned_df = decontaminate(docs_df, benchmark_df)

    assert cleaned_df.columns == docs_df.columns
    assert [row["text"] for row in collect_sorted(cleaned_df)] == [
        f"é {filler}, [removed]. Fin",
        f"{filler} {first_half} [removed] {second_half}",
        f"an [removed] {filler}",
        *EDGE_CASE_TEXTS,
    ]
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").isEmpty()
    matched_item_ids = [
        row["item_ids"]
        for row in collect_sorted(find_contamination(docs_df, benchmark_df))
    ]
    assert matched_item_ids[:4] == [["1"], ["1"], ["1"], []]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert_rows_equal(
        decontaminate(
            create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
        ),
        [(0, "a")],
    )
