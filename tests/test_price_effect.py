"""Test the ring-based price effect estimate on synthetic data with a known true effect."""

import math
import random

import pytest

from mansard.plans.spatial.price_effect import social_housing_price_effect
from tests.builders import make_programme, make_sale, write_tables

METRES_PER_DEGREE = 111_195


def test_recovers_known_effect_despite_local_trends(spark, tmp_path):
    rng = random.Random(6)
    true_effects = {1: -0.10, 2: 0.0}
    register, housing = [], []
    for index in range(16):
        district = 1 + index // 8
        longitude = 2.25 + index // 4 * 0.04
        latitude = 48.80 + (index - index // 4 * 4) * 0.03
        site = {
            "longitude": str(longitude),
            "latitude": str(latitude),
            "annee_financement": "2022",
        }
        for updated_at in ("2022-01-01", "2023-01-01"):
            housing.append(
                make_programme(f"P{index}", str(district), date_maj=updated_at, **site)
            )
        local_trend = rng.uniform(-0.05, 0.05)
        near_premium = rng.uniform(-0.2, 0.2)
        for _ in range(500):
            is_near = rng.random() < 0.5
            year = rng.randint(2020, 2024)
            angle = rng.uniform(0, 7)
            distance_deg = (
                rng.uniform(0, 100) + (0 if is_near else 400)
            ) / METRES_PER_DEGREE
            log_price = local_trend * (year - 2022) + rng.gauss(0, 0.05)
            log_price += is_near * (
                near_premium + true_effects[district] * (year > 2022)
            )
            register.append(
                make_sale(
                    f"deed {len(register)}",
                    1 if rng.random() < 0.02 else 500_000 * math.exp(log_price),
                    date_mutation=f"{year}-06-01",
                    code_departement="75" if is_near else "92",
                    longitude=str(longitude + distance_deg * math.cos(angle) / 0.658),
                    latitude=str(latitude + distance_deg * math.sin(angle)),
                )
            )

    register += [
        make_sale("nowhere"),
        make_sale("far away", longitude="5.0", latitude="45.0"),
    ]
    housing += [
        make_programme("unplaced", "1"),
        make_programme("remote", "3", longitude="3", latitude="47"),
    ]
    data_dir = write_tables(tmp_path, register=register, housing=housing)
    estimates = social_housing_price_effect(spark, data_dir).collect()
    by_district = {row.arrondissement: row for row in estimates}
    assert {
        district: row.effect for district, row in by_district.items()
    } == pytest.approx({**true_effects, None: -0.05}, abs=0.012)
    assert [by_district[district].n_programmes for district in (1, 2, None)] == [
        8,
        8,
        16,
    ]
    assert 0 < by_district[1].std_error < 0.01 < by_district[None].std_error
    assert [
        by_district[district].n_programmes_left_out for district in (1, 2, None)
    ] == [1, 0, 2]
    citywide = by_district[None]
    n_nominal_sales = sum(row["valeur_fonciere"] == "1" for row in register)
    assert (citywide.n_sales_unplaced, citywide.n_sales_beyond_reach) == (1, 1)
    assert (citywide.n_sales_off_market, citywide.n_sales_used) == (
        n_nominal_sales,
        8000 - n_nominal_sales,
    )


def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir):
    estimates = social_housing_price_effect(spark, awkward_dir).collect()
    assert estimates and all(math.isfinite(row.effect) for row in estimates)
