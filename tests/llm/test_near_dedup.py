import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mansard.llm import near_copies
from mansard.llm.kernels.shingles import HASH_STEP, ShingleSets, mix64
from mansard.llm.kernels.signatures import (
    Banding,
    describe_texts,
    min_hash,
    super_min_hash,
)
from mansard.llm.near_copies import BLOCK_TEXTS, MAX_BUCKET_TEXTS, Similarity
from mansard.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_report,
)
from tests.builders import LOW_THRESHOLD_SETTINGS, settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    generate_words,
    generate_text,
    read_column,
    replace_random_words,
    shingles,
    create_documents_df,
    create_documents_df_with_ids,
    write_corpus,
)

TINY_LIMITS = {MAX_BUCKET_TEXTS.key: "6", BLOCK_TEXTS.key: "8"}


def expected_groups(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in enumerate(texts)
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in connected_components(shingle_sets).items()
    ]


def generate_near_duplicate_corpus() -> list[str]:
    """Generate variants of two texts at varying edit distances, sliding windows and boilerplate-heavy texts."""
    base = generate_text("base", 60)
    boilerplate = generate_text("notice", 40)
    window_words = generate_words("drift", 140)
    variant = replace_random_words(base, "rival", 9)
    texts = [replace_random_words(base, seed, seed % 9) for seed in range(90)]
    texts += [replace_random_words(variant, -seed, seed % 3) for seed in range(30)]
    texts += [" ".join(window_words[start : start + 50]) for start in range(0, 90, 3)]
    texts += [
        f"{boilerplate} {generate_text(seed, 2 + seed % 25)}" for seed in range(80)
    ]
    random.Random(0).shuffle(texts)
    return texts


def reference_super_min_hash(shingle_hashes: np.ndarray, n_slots: int) -> list[int]:
    """Compute a SuperMinHash signature over every shingle and slot, without early termination."""
    seeds = mix64(np.arange(1, n_slots + 1, dtype=np.uint64) * HASH_STEP)
    signature = [2**64 - 1] * n_slots
    for shingle_hash in shingle_hashes:
        slots = list(range(n_slots))
        for rank, random_bits in enumerate(mix64(seeds + shingle_hash).tolist()):
            swap_index = rank + ((random_bits >> 32) * (n_slots - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


@pytest.fixture
def seats_compared(monkeypatch) -> Iterator[list[int]]:
    """Record the number of texts sent to each comparison pass."""
    counts, original_linked = [], near_copies._linked

    def count_and_compare(tiles, similarity):
        counts.append(tiles.count())
        return original_linked(tiles, similarity)

    monkeypatch.setattr(near_copies, "_linked", count_and_compare)
    return counts


def test_early_termination_does_not_change_signatures():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, 345, dtype=np.uint64)
    offsets = np.array([0, 1, 1, 5, 45, 345])
    expected = [
        reference_super_min_hash(doc_hashes, 24)
        for doc_hashes in np.split(shingle_hashes, offsets[1:-1])
    ]
    assert super_min_hash(ShingleSets(shingle_hashes, offsets), 24).tolist() == expected


def test_super_min_hash_is_unbiased_with_lower_variance_than_min_hash():
    union = np.random.default_rng(0).integers(0, 2**64, (1500, 40), dtype=np.uint64)
    left, right = (
        ShingleSets(subset.ravel(), np.arange(1501) * 30)
        for subset in (union[:, :30], union[:, 10:])
    )
    super_min_hash_estimates, min_hash_estimates = (
        (sketch(left, 64) == sketch(right, 64)).mean(axis=1)
        for sketch in (super_min_hash, min_hash)
    )
    assert super_min_hash_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert min_hash_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert super_min_hash_estimates.var() < 0.7 * min_hash_estimates.var()


@pytest.mark.parametrize("sketch", [min_hash, super_min_hash])
@pytest.mark.parametrize("size", [10, 200])
def test_lsh_band_collision_rate_matches_expected_probability(sketch, size):
    banding = Banding.tuned(threshold=0.8, max_miss=1e-5, max_slots=256)
    union = np.random.default_rng(0).integers(0, 2**64, (500, size), dtype=np.uint64)
    left, right = (
        sketch(
            ShingleSets(subset.ravel(), np.arange(501) * subset.shape[1]),
            banding.bands * banding.rows,
        )
        for subset in (union[:, : -size // 10], union[:, size // 10 :])
    )
    collisions = (left == right).reshape(500, banding.bands, banding.rows).all(axis=2)
    assert banding.miss_rate(0.8) <= 1e-5 and collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.8**banding.rows, rel=0.05)


def test_signature_is_independent_of_other_texts_in_batch():
    long_text = generate_text("long", 150_000)
    banding = Banding(4, 2)
    single_result = describe_texts(pa.array([long_text]), 5, banding)
    batch_result = describe_texts(
        pa.array(["a b", generate_text(1, 70_000), None, long_text, "c"]), 5, banding
    )
    assert single_result[0] == batch_result[3]


def test_report_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *read_column(sample_dir)[:500],
        *EDGE_CASE_TEXTS,
        "SAME",
        "É",
        "a b",
        "A\x0bb",
        "a\xa0b",
    ]
    report_df = near_duplicate_report(spark, write_corpus(tmp_path, texts))
    assert report_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows_equal(report_df, expected_groups(texts, 2))


@pytest.mark.parametrize(
    ("limits", "size"),
    [({}, 2), (TINY_LIMITS, 2), (TINY_LIMITS | LOW_THRESHOLD_SETTINGS, 5)],
)
def test_oversized_buckets_preserve_connected_components(spark, limits, size):
    texts = generate_near_duplicate_corpus()
    with settings(spark, limits):
        groups_df = near_duplicate_groups(
            create_documents_df(spark, texts), similarity=Similarity(size)
        )
        assert_rows_equal(groups_df, expected_groups(texts, size))


def test_comparisons_scale_linearly_with_near_duplicates_and_boilerplate(
    spark, seats_compared
):
    base = generate_text("base", 200)
    boilerplate = generate_text("notice", 80)
    texts = [replace_random_words(base, seed, 1) for seed in range(1500)]
    texts += [f"{boilerplate} {generate_text(seed, 25)}" for seed in range(1500)]
    groups_df = near_duplicate_groups(create_documents_df(spark, texts))
    assert_rows_equal(
        groups_df.filter("kept").select("doc_id"), [(0,), *zip(range(1500, 3000))]
    )
    assert sum(seats_compared) < 2 * len(texts)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    words = generate_words("edge", 11)
    long_text = generate_text("long", 60_000)
    at_threshold = [(20, " ".join(words[:8])), (21, " ".join(words[:9]))]
    below_threshold = [(22, " ".join(words[2:9])), (23, " ".join(words[2:10]))]
    rows = [
        (7, "a b"),
        (7, "a b"),
        (8, "A  b"),
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (2, None),
    ]
    rows += [(3, "x"), (3, "y"), (4, "y"), (11, long_text), (10, f"{long_text} more")]
    docs_df = create_documents_df_with_ids(spark, rows + at_threshold + below_threshold)
    conflicting_columns = dict.fromkeys(
        ["kept", "node", "_key", "_kept", "component_id"], F.lit("mine")
    )
    deduplicated_df = drop_near_duplicates(docs_df.withColumns(conflicting_columns))
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    expected_ids = [7, None, None, 1, 2, 3, 10, 20, 22, 23]
    assert_rows_equal(
        deduplicated_df.drop("text"),
        [(doc_id, *["mine"] * 5) for doc_id in expected_ids],
    )


def test_rows_with_same_id_merge_their_components(spark):
    rows = [(1, "x"), (5, "x"), (5, "y"), (5, "y"), (5, None), (6, "y"), (None, "y")]
    groups_df = (
        near_duplicate_groups(create_documents_df_with_ids(spark, rows))
        .drop("n_shingles")
        .distinct()
    )
    assert_rows_equal(
        groups_df, [(1, 1, True), (5, 1, False), (6, 1, False), (None, None, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_ids_must_be_integers(spark):
    with pytest.raises(TypeError, match="integer"):
        near_duplicate_groups(create_documents_df(spark, ["a"]), doc_id="text")
