"""Test suspicious sale scoring on synthetic data with injected anomalies."""

import random

from mansard.plans.quality.suspicion import suspicious_sales
from tests.brute_force import run_specification
from tests.builders import make_sale, write_tables


def test_flags_only_injected_anomalies_with_expected_cause(spark, tmp_path):
    rng = random.Random(4)

    def make_flat_sale(
        deed_id: str,
        price_factor=1.0,
        area_factor=1.0,
        level=10_000,
        noise=0.15,
        **overrides,
    ):
        area = 44 * rng.lognormvariate(0, 0.15)
        price = area * level * rng.lognormvariate(0, noise)
        location = {
            "longitude": str(rng.gauss(2.37, 0.004)),
            "latitude": str(rng.gauss(48.86, 0.004)),
        }
        return make_sale(
            deed_id, price * price_factor, area * area_factor, **(location | overrides)
        )

    rural_market = {"code_departement": "01", "level": 1500}
    mixed_market = {"code_commune": "75116", "noise": 1.0}
    same_flat = {
        "code_commune": "75116",
        "id_parcelle": "p",
        "lot1_numero": "1",
        "noise": 0,
    }
    normal_sales = [
        *[make_flat_sale(f"city {n}") for n in range(300)],
        *[
            make_flat_sale(f"village {n}", code_commune=f"01{n:03d}", **rural_market)
            for n in range(40)
        ],
        make_flat_sale("bought", date_mutation="2020-01-01", **same_flat),
        make_flat_sale("back to normal", date_mutation="2022-01-01", **same_flat),
    ]
    anomalous_sales = [
        make_flat_sale("price_too_high", price_factor=10),
        make_flat_sale("price_too_low", price_factor=1e-5),
        make_flat_sale(
            "price_too_high for a village", 7, code_commune="01999", **rural_market
        ),
        make_flat_sale(
            "price_too_low for this flat", 0.15, date_mutation="2021-01-01", **same_flat
        ),
        make_flat_sale("wrong_size", area_factor=10),
        make_flat_sale("wrong_location", longitude="48.86", latitude="2.37"),
        make_flat_sale("unusable_price", price_factor=0),
        make_flat_sale("unusable_area", area_factor=0),
        make_sale("conflicting_prices", 500_000),
        make_sale("conflicting_prices", 510_000),
    ]
    noisy_sales = [make_flat_sale(f"mixed {n}", **mixed_market) for n in range(200)]
    data_dir = write_tables(
        tmp_path, register=normal_sales + anomalous_sales + noisy_sales
    )
    flagged_df = suspicious_sales(spark, data_dir).where("suspicious")
    assert dict(flagged_df.select("id_mutation", "likely_cause").collect()) == {
        row["id_mutation"]: row["id_mutation"].split()[0] for row in anomalous_sales
    }


def test_every_sale_deed_is_scored_exactly_once(spark, awkward_dir):
    sales_pdf = run_specification("register_rows", awkward_dir).query(
        "nature_mutation == 'Vente'"
    )
    scored_pdf = suspicious_sales(spark, awkward_dir).toPandas()
    assert sorted(scored_pdf["id_mutation"]) == sorted(
        sales_pdf["id_mutation"].dropna().unique()
    )
    assert scored_pdf["score"].between(0, 1).all()
    assert (scored_pdf["suspicious"] == scored_pdf["likely_cause"].notna()).all()
