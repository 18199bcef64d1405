"""Test operators against brute-force references, on both the regular and hot-key code paths."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from mansard.operators.clipping import sigma_clip
from mansard.operators.graph import connected_components, find_roots
from mansard.operators.levels import lookup_levels
from mansard.operators.ordering import with_row_index, with_rank, with_previous
from mansard.operators.quantiles import group_quantiles
from mansard.operators.similarity import find_similar_texts
from mansard.operators.skew import find_hot_groups, lookup_join
from mansard.operators.tiling import salted_join
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import scratch_scope
from tests.brute_force import clip, find_components, edit_distance
from tests.builders import LOW_THRESHOLD_SETTINGS, settings
from tests.comparison import assert_rows_equal, rows_of


def skewed_rows() -> list[tuple[str | None, float, int]]:
    """Return (key, value, id) rows: a hot key with a dominant value, a hot null key and small groups."""
    rng = random.Random(3)
    values = {
        "hot": [7.0] * 150 + [rng.gauss(7, 30) for _ in range(250)] + [1e6, -1e6],
        "narrow": [1000 + rng.random() / 1000 for _ in range(150)],
        None: [rng.lognormvariate(0, 2) for _ in range(150)],
        **{
            f"small {size}": [float(rng.randrange(4)) for _ in range(size)]
            for size in range(1, 9)
        },
    }
    rows = [(key, value) for key, group in values.items() for value in group]
    return [(*row, row_id) for row_id, row in enumerate(rng.sample(rows, len(rows)))]


@pytest.fixture
def table(spark):
    return create_small_dataframe(
        spark, skewed_rows(), "key string, value double, id int"
    )


@pytest.fixture
def groups() -> dict[str | None, list[tuple[float, int]]]:
    rows_by_key = defaultdict(list)
    for key, value, row_id in skewed_rows():
        rows_by_key[key].append((value, row_id))
    return {key: sorted(members) for key, members in rows_by_key.items()}


def test_only_groups_larger_than_half_a_partition_are_hot(spark, table):
    assert not find_hot_groups(table, ["key"])
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        regular_df, hot_df = find_hot_groups(table, ["key"]).split(table)
    assert {key for key, *_ in rows_of(hot_df)} == {"hot", "narrow", None}
    assert regular_df.count() == 36


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, table, either_route, how):
    labels = {"hot": "h", None: "n", "small 2": "s", "unused": "u"}
    expected = {
        "inner": [(*row, labels[row[0]]) for row in skewed_rows() if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in skewed_rows()],
        "left_semi": [row for row in skewed_rows() if row[0] in labels],
        "left_anti": [row for row in skewed_rows() if row[0] not in labels],
    }
    lookup_df = create_small_dataframe(
        spark, list(labels.items()), "key string, label string"
    )
    assert_rows_equal(lookup_join(table, lookup_df, ["key"], how), expected[how])


def test_group_quantiles(table, groups, either_route):
    quantiles = {
        "least": 0.0,
        "p10": 0.1,
        "q1": 0.25,
        "median": 0.5,
        "p93": 0.93,
        "greatest": 1.0,
    }
    expected = []
    for key, members in groups.items():
        values = [value for value, _ in members]
        exact_quantiles = np.quantile(values, list(quantiles.values())).tolist()
        expected.append((key, len(values), statistics.fmean(values), *exact_quantiles))
    assert_rows_equal(group_quantiles(table, ["key"], "value", quantiles), expected)


def test_with_row_index(table, groups, either_route):
    expected = [
        (key, *member, index, len(members))
        for key, members in groups.items()
        for index, member in enumerate(members)
    ]
    assert_rows_equal(with_row_index(table, ["key"], ["value", "id"]), expected)


def test_with_rank_assigns_same_rank_to_ties(table, groups, either_route):
    expected = [
        (key, value, row_id, sum(other < value for other, _ in members), len(members))
        for key, members in groups.items()
        for value, row_id in members
    ]
    assert_rows_equal(with_rank(table, ["key"], "value"), expected)


def test_with_previous(table, groups, either_route):
    expected = [
        (row_id, previous_id)
        for members in groups.values()
        for (_, previous_id), (_, row_id) in pairwise([(None, None), *members])
    ]
    lagged_df = with_previous(table, ["key"], ["value", "id"])
    assert_rows_equal(lagged_df.select("id", "previous.id"), expected)


@pytest.mark.parametrize("bin_width", [1 / 1024, 5.0])
def test_sigma_clip_is_independent_of_bin_width(table, groups, bin_width):
    expected = []
    for key, members in groups.items():
        inliers, n_cuts = clip([value for value, _ in members])
        expected.append(
            (key, len(members), len(inliers), n_cuts, statistics.fmean(inliers))
        )
    assert max(n_cuts for *_, n_cuts, _ in expected) > 3
    assert_rows_equal(
        sigma_clip(table, ["key"], "value", bin_width=bin_width), expected
    )


def test_find_roots_handles_chains_stars_and_cycles(spark, either_route):
    chain = {node: node - 1 for node in range(1, 34)}
    star = dict.fromkeys(range(100, 160), 2)
    cycles = {200: 201, 201: 200, 210: 211, 211: 212, 212: 210, 213: 212, 214: 213}
    parents_df = create_small_dataframe(
        spark, list((chain | star | cycles).items()), "node int, parent int"
    )
    assert_rows_equal(
        find_roots(parents_df),
        [(node, parent, 0, node) for node, parent in chain.items()]
        + [(node, parent, 0, 3) for node, parent in star.items()]
        + [(node, parent, None, None) for node, parent in cycles.items()],
    )


def test_connected_components_handles_paths_hubs_and_cliques(spark, either_route):
    path = list(pairwise(random.Random(5).sample(range(40), 40)))
    hub = [(999, node) for node in range(100, 160)]
    edges = [
        *path,
        *hub,
        *combinations(range(200, 205), 2),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    expected = [
        (node, min_node)
        for node, min_node in find_components(edges).items()
        if node != min_node
    ]
    assert_rows_equal(
        connected_components(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


@pytest.mark.parametrize(
    ("max_edits", "bucket_capacity"), [(1, 8), (2, 8), (2, 128), (2, 1000)]
)
def test_find_similar_texts_returns_all_pairs_within_max_edits(
    spark, max_edits, bucket_capacity
):
    rng = random.Random(8)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            char = rng.choice(["", *"AEKZ17 É🌱a"])
            text = text[:pos] + char + text[pos + rng.randrange(2) :]
        return text

    originals = [
        "12 RUE DES ESSAIS",
        "7",
        "ÉÉÉ",
        "3 QUAI W" + ", PASSAGE COMMUN" * 6,
        "COUR" * 20,
    ]
    rows = sorted(
        {(rng.choice("aaab"), add_typos(text)) for text in originals for _ in range(70)}
    )
    expected = [
        (block, a, b, distance)
        for (block, a), (other_block, b) in combinations(rows, 2)
        if block == other_block
        and abs(len(a) - len(b)) <= max_edits
        and (distance := edit_distance(a, b)) <= max_edits
    ]
    texts_df = create_small_dataframe(
        spark, [*rows, *rows[:5], ("a", None)], "block string, text string"
    )
    assert len(expected) > 100
    assert_rows_equal(
        find_similar_texts(texts_df, ["block"], "text", max_edits, bucket_capacity),
        expected,
    )


def test_group_quantiles_handles_extreme_values(spark, either_route):
    values = [5e-324, 1e-300, 1.0, 1e300, math.nextafter(math.inf, 0)]
    df = create_small_dataframe(
        spark, [("k", value) for value in [*values, None]], "key string, v double"
    )
    result = group_quantiles(df, ["key"], "v", {"q1": 0.25, "q3": 0.75}).first()
    assert (result.n_values, result.q1, result.q3) == (5, 1e-300, 1e300)


def test_find_similar_texts_is_exact_for_many_long_near_duplicates(spark):
    rng = random.Random(9)
    codes = sorted({"".join(rng.choices("ABCDEFGHIJKL", k=7)) for _ in range(4000)})
    prefix = "RESIDENCE DES GRANDS JARDINS PARTAGES, " * 2
    suffix = ", PASSAGE COMMUN" * 3
    texts_df = create_small_dataframe(
        spark,
        [("a", prefix + code + suffix) for code in codes],
        "block string, t string",
    )
    # A common prefix and suffix do not affect edit distance, so compare only the codes to keep this fast.
    expected = duckdb.execute(
        """SELECT 'a', $start || a || $end, $start || b || $end, levenshtein(a, b) AS distance
        FROM unnest($codes) AS one(a), unnest($codes) AS other(b) WHERE a < b AND distance <= 2""",
        {"codes": codes, "start": prefix, "end": suffix},
    ).fetchall()
    assert len(expected) > 100
    assert_rows_equal(find_similar_texts(texts_df, ["block"], "t", 2), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, table, either_route):
    left_df = table.select("key", "id")
    right_df = table.filter("id < 200").selectExpr("key", "id AS other")
    pairs = rows_of(
        salted_join(left_df, right_df, ["key"], 20).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert_rows_equal(
        [pair[:3] for pair in pairs], rows_of(left_df.join(right_df, "key"))
    )
    rows_per_partition = Counter(
        partition_id for key, *_, partition_id in pairs if key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_lookup_levels_resolves_multiple_levels(spark, table, either_route):
    sizes_df = create_small_dataframe(
        spark, [("hot", 1), ("small 2", 2), ("sma", 3)], "name string, size int"
    )
    levels = {"own": F.col("key"), "family": F.left("key", F.lit(3))}
    result_df = lookup_levels(table, sizes_df, "name", levels).select(
        "id", "own.size", "family.size"
    )
    get_size = dict(rows_of(sizes_df)).get
    assert_rows_equal(
        result_df,
        [(n, get_size(key), get_size(key and key[:3])) for key, _, n in skewed_rows()],
    )


def test_connected_components_releases_intermediate_results(spark):
    edges_df = create_small_dataframe(
        spark, list(pairwise(random.Random(5).sample(range(40), 40))), "a int, b int"
    )
    with scratch_scope(spark):
        labels_df = connected_components(edges_df)
        scratch_dir = Path(labels_df.inputFiles()[0].removeprefix("file://")).parents[1]
        assert labels_df.count() == 39 and len(list(scratch_dir.iterdir())) <= 2
