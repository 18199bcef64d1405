"""Compare nearest-neighbour search with brute force, using small cells to force a deep tree."""

import math
import random

import numpy as np
import pytest

from mansard.functions.geo import EARTH_RADIUS_M, to_cartesian
from mansard.operators.neighbours.picking import Picker
from mansard.operators.neighbours.search import AXES, NeighbourSearch
from mansard.operators.neighbours.time_windows import UnboundedWindow, LookbackWindow
from mansard.plans.spatial.proximity import comparable_sales
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import materialize, get_write_metrics
from tests.builders import make_sale, write_tables
from tests.comparison import assert_rows_equal


def haversine(a: tuple, b: tuple) -> float:
    lon_a, lat_a, lon_b, lat_b = map(math.radians, (*a[:2], *b[:2]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_points(seed: int) -> list[tuple]:
    """Generate (longitude, latitude, day, kind, id) tuples.

    Points cover a town with two dense clusters, the North Pole and the antimeridian.
    """
    rng = random.Random(seed)
    locations = [
        *[(rng.gauss(2.35, 0.006), rng.gauss(48.85, 0.004)) for _ in range(250)],
        *[
            (rng.gauss(2.35 + seed / 400, 2e-5), rng.gauss(48.865, 2e-5))
            for _ in range(60)
        ],
        *[(2.351, 48.851)] * 60,
        *[(rng.uniform(-180, 180), 90 - rng.random() / 300) for _ in range(30)],
        *[(rng.choice([-1, 1]) * (180 - rng.random() / 300), 0.0) for _ in range(30)],
        (float(seed), 0.0),
    ]
    return [
        (*location, rng.randint(-40, 60), rng.choice("aaab"), n)
        for n, location in enumerate(locations)
    ]


@pytest.mark.parametrize(
    ("k", "whole_metres", "when"),
    [(1, False, UnboundedWindow()), (5, True, LookbackWindow(30))],
    ids=["nearest with its ties", "five recent by whole metres"],
)
def test_search_matches_brute_force(spark, k, whole_metres, when):
    queries = generate_points(1)
    candidates = generate_points(2)
    radius = 500
    expected = []
    for query in queries:
        neighbours = sorted(
            ((distance + 0.5) // 1 if whole_metres else distance, candidate[4])
            for candidate in candidates
            if candidate[3] == query[3]
            and (when == UnboundedWindow() or 1 <= query[2] - candidate[2] <= when.days)
            and (distance := haversine(query, candidate)) <= radius
        )
        max_distance = neighbours[k - 1][0] + 1e-6 if len(neighbours) >= k else radius
        neighbours = neighbours[:k] if whole_metres else neighbours
        expected += [
            (query[4], neighbour_id, metres)
            for metres, neighbour_id in neighbours
            if metres <= max_distance
        ]

    def build_cartesian_df(rows: list[tuple]):
        schema = "longitude double, latitude double, day int, kind string, id int"
        points_df = create_small_dataframe(spark, rows, schema).withColumns(
            to_cartesian()
        )
        return points_df.select(*AXES, "kind", "id", "day")

    search = NeighbourSearch(
        k, radius, 1e-6, whole_metres, ["kind"], when, cell_capacity=12
    )
    result_df = search.run(build_cartesian_df(queries), build_cartesian_df(candidates))
    pairs_df = result_df.selectExpr("id", "explode(neighbours) AS near")
    assert_rows_equal(pairs_df.select("id", "near.id", "near.distance_m"), expected)


def test_dense_cluster_is_split_across_picker_calls(spark, monkeypatch):
    class BoundedPicker(Picker):
        def pick(self, queries, candidates):
            assert candidates.num_rows < 600
            return super().pick(queries, candidates)

    monkeypatch.setattr("mansard.operators.neighbours.search.Picker", BoundedPicker)
    cluster_df = spark.range(2000).selectExpr(
        "id / 1e4 AS x", "0d AS y", f"{EARTH_RADIUS_M}d AS z", "id"
    )
    search = NeighbourSearch(k=3, radius_m=500, cell_capacity=100)
    result_df = search.run(cluster_df.filter("id IN (0, 1999)"), cluster_df).select(
        "id", "neighbours.id"
    )
    assert sorted(result_df.collect()) == [(0, [0, 1, 2]), (1999, [1999, 1998, 1997])]


def test_dense_points_are_not_materialized_at_every_level(spark, monkeypatch):
    materialized_tables = set()

    def materialize_and_record(df, **metrics):
        materialized_tables.add(table := materialize(df, **metrics))
        return table

    monkeypatch.setattr(
        "mansard.operators.neighbours.search.materialize", materialize_and_record
    )
    n_points = 24_000
    points_df = spark.range(n_points).selectExpr(
        "rand(1) * 125 AS x", "rand(2) * 125 AS y", f"{EARTH_RADIUS_M - 15}d AS z", "id"
    )
    result_df = NeighbourSearch(k=5, radius_m=1000).run(points_df, points_df)
    assert (
        result_df.filter("size(neighbours) = 5 AND neighbours[0].id = id").count()
        == n_points
    )
    assert (
        sum(get_write_metrics(table).n_rows for table in materialized_tables)
        < 4 * n_points
    )


def test_each_step_scans_each_input_at_most_once_in_deep_tree(
    spark, monkeypatch, capsys
):
    plans = []

    def explain_and_materialize(df, **metrics):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return materialize(df, **metrics)

    monkeypatch.setattr(
        "mansard.operators.neighbours.search.materialize", explain_and_materialize
    )
    points_df = spark.range(200).selectExpr(
        "id * 5d AS x", "9d AS y", f"{EARTH_RADIUS_M}d AS z", "id"
    )
    queries_df, candidates_df = (
        points_df.withColumnRenamed("id", name) for name in ("buyer", "seller")
    )
    result_df = NeighbourSearch(k=1, radius_m=500, cell_capacity=60).run(
        queries_df, candidates_df
    )
    assert result_df.filter("neighbours[0].seller = buyer").count() == 200
    for id_col in ("buyer", "seller"):
        read_schema = f"ReadSchema: struct<x:double,y:double,z:double,{id_col}:bigint>"
        assert max(plan.count(read_schema) for plan in plans) == 1


def test_search_without_candidates_returns_no_rows(spark):
    points_df = spark.range(9).selectExpr(
        "id * 5d AS x", "0d AS y", f"{EARTH_RADIUS_M}d AS z", "id"
    )
    assert (
        NeighbourSearch(k=1, radius_m=500)
        .run(points_df, points_df.filter("id < 0"))
        .collect()
        == []
    )


def test_search_matches_null_keys_and_deduplicates_query_points(spark):
    rows = [
        (n * 10.0, 0.0, EARTH_RADIUS_M, None if n % 2 else "a", n) for n in range(40)
    ]
    points_df = create_small_dataframe(
        spark, rows, "x double, y double, z double, kind string, id int"
    )
    search = NeighbourSearch(2, 100, whole_metres=True, keys=["kind"], cell_capacity=12)
    result_df = search.run(points_df.union(points_df), points_df).select(
        "id", "neighbours.id"
    )
    assert sorted(result_df.collect()) == [
        (n, [n, n - 2 if n > 1 else n + 2]) for n in range(40)
    ]


def test_all_sales_with_same_location_and_date_get_valuations(spark, tmp_path):
    location = {"longitude": "2.35", "latitude": "48.85"}
    register_rows = [
        *[make_sale("earlier", 100_000, 10, date_mutation="2021-01-15", **location)]
        * 2,
        *[make_sale(f"flat {area}", area=area, **location) for area in range(1, 8)],
        make_sale("unlocated"),
        make_sale("no commune", code_commune=None, **location),
        make_sale(None, **location),
    ]
    expected_flats = [
        (f"flat {area}", 1, "earlier", area * 10_000.0) for area in range(1, 8)
    ]
    valuations_df = comparable_sales(
        spark, write_tables(tmp_path, register=register_rows)
    )
    assert_rows_equal(valuations_df, [("earlier", 0, None, None), *expected_flats])


def test_search_with_large_cells_matches_brute_force(spark, either_route):
    rng = np.random.default_rng(7)
    n_sales = 9000
    k = 5
    radius = 200
    lookback_days = 30
    buildings = rng.normal(size=(2000, 2)) * rng.choice([3, 60, 900], size=(2000, 1))
    buildings[:150] = buildings[0]
    locations = rng.choice(buildings, n_sales)
    days = rng.integers(0, 70, n_sales)
    expected = []
    for sale_id, (location, day) in enumerate(zip(locations, days)):
        chord_lengths = np.linalg.norm(locations - location, axis=1)
        distances_m = (
            2 * EARTH_RADIUS_M * np.arcsin(chord_lengths / (2 * EARTH_RADIUS_M))
        )
        neighbour_ids = np.flatnonzero(
            (distances_m <= radius) & (days < day) & (days >= day - lookback_days)
        )
        if len(neighbour_ids):
            order = np.argsort(
                np.floor(distances_m[neighbour_ids] + 0.5), kind="stable"
            )
            expected.append((sale_id, neighbour_ids[order[:k]].tolist()))

    rows = zip(
        *locations.T.tolist(), [EARTH_RADIUS_M] * n_sales, range(n_sales), days.tolist()
    )
    sales_df = create_small_dataframe(
        spark, list(rows), "x double, y double, z double, id int, day int"
    )
    search = NeighbourSearch(
        k, radius, whole_metres=True, when=LookbackWindow(lookback_days)
    )
    assert (
        sorted(search.run(sales_df, sales_df).select("id", "neighbours.id").collect())
        == expected
    )
