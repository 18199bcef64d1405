"""Compare jobs that iterate to convergence with plain Python reference implementations."""

import math
import statistics
from collections import Counter
from itertools import product

import pytest

from mansard.plans.parcels.links import parcel_groups
from mansard.plans.quality.outliers import clipped_commune_prices
from mansard.plans.spatial.grid import price_grid_fill
from tests.brute_force import clip, find_components, run_specification
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_parcel_groups(spark, data_dir):
    deed_parcels = run_specification("register_rows", data_dir)[
        ["id_mutation", "id_parcelle"]
    ].dropna()
    parcels_by_deed = deed_parcels.groupby("id_mutation")["id_parcelle"].unique()
    group_by_parcel = find_components(
        (parcels[0], parcel) for parcels in parcels_by_deed for parcel in parcels
    )
    n_parcels = Counter(group_by_parcel.values())
    n_deeds = Counter(group_by_parcel[parcels[0]] for parcels in parcels_by_deed)
    expected = [
        (parcel, group, n_parcels[group], n_deeds[group])
        for parcel, group in group_by_parcel.items()
        if n_parcels[group] > 1
    ]
    assert_rows_equal(parcel_groups(spark, data_dir), expected)


def test_clipped_prices(spark, data_dir):
    expected = []
    for commune, prices in run_specification("home_sales", data_dir).groupby(
        "code_commune"
    )["prix_m2"]:
        inliers, n_iterations = clip(list(map(math.log, prices)))
        expected.append(
            (
                commune,
                len(prices),
                len(inliers),
                n_iterations,
                math.exp(statistics.fmean(inliers)),
            )
        )
    assert_rows_equal(clipped_commune_prices(spark, data_dir), expected)


def test_price_grid_fill(spark, data_dir):
    cells = run_specification("price_grid", data_dir).query(
        "cells_per_degree == 256 and n_sales >= 3"
    )
    filled = {
        (cell.cell_x, cell.cell_y): (0, cell.median_prix_m2)
        for cell in cells.itertuples()
    }

    def get_neighbourhood(cell: tuple) -> set[tuple]:
        return {
            (cell[0] + dx, cell[1] + dy) for dx, dy in product((-1, 0, 1), repeat=2)
        }

    for ring in range(1, 6):
        frontier = {
            neighbour for cell in filled for neighbour in get_neighbourhood(cell)
        } - filled.keys()
        filled |= {
            cell: (
                ring,
                statistics.fmean(
                    filled[n][1] for n in get_neighbourhood(cell) if n in filled
                ),
            )
            for cell in frontier
        }
    expected = [(*cell, *value) for cell, value in filled.items()]
    assert_rows_equal(price_grid_fill(spark, data_dir), expected)
