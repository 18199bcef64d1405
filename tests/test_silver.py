"""Test bronze-to-silver transformations on handcrafted rows with known expected output."""

import math
import random
from pathlib import Path

import pytest

from mansard.plans.quality.audit import compute_housing_funnel, compute_register_funnel
from mansard.plans.quality.codes import district_code_check
from mansard.plans.quality.quarantine import (
    ACCEPTED,
    QUARANTINED,
    get_housing_error_conditions,
    validate_and_quarantine,
)
from mansard.plans.quality.repair import transactions_repair
from mansard.plans.silver.departments import NationalSales
from mansard.plans.silver.steps import expected_readiness, written_sales
from mansard.plans.silver.transactions import clean_sales
from mansard.sources import inputs
from mansard.sources.tables import Table
from tests.builders import (
    make_dataframe,
    make_housing_file,
    make_programme,
    make_register_file,
    make_sale,
    write_tables,
)
from tests.comparison import assert_rows_equal, rows_of

REGISTER_ROWS = [
    make_sale("ordinary"),
    make_sale("look-alike in another deed", price="500000.0"),
    make_sale("same price per m2", 250_000, 25),
    make_sale("other department", code_departement="01", code_commune="01XXX"),
    make_sale("off plan", nature_mutation="Vente en l'état futur d'achèvement"),
    make_sale("two lots", nombre_lots="2"),
    make_sale("unknown lots", nombre_lots=None),
    make_sale("no price", price="NA", code_commune="751XX"),
    make_sale("decimal comma", price="1,5"),
    make_sale("no area", area=None),
    make_sale("no area again", area=""),
    make_sale("impossible date", 90_000, 9, date_mutation="2023-02-30"),
    make_sale("zero area", area=0),
    make_sale("zero by zero", 0, 0),
    make_sale(
        "whole city",
        123_456.5,
        20,
        code_commune="75056",
        nombre_lots="1.0",
        type_local="None",
    ),
]
EXPECTED_SILVER_SALES = [
    (11, 2021, 10_000.0, "Appartement", 2),
    (11, 2021, 10_000.0, "Appartement", 2),
    (11, None, 10_000.0, "Appartement", 2),
    (11, 2021, math.inf, "Appartement", 2),
    (11, 2021, None, "Appartement", 2),
    (56, 2021, 6172.825, None, 2),
]
HOUSING_ROWS = [
    make_programme("twice", "18", "6"),
    make_programme("twice", "18", "6.0"),
    make_programme("equal once projected", "18", "6"),
    make_programme("lowest", "1", "24", adresse='3 rue C; bât. "D"'),
    make_programme("highest", "20", "-8", adresse="4 rue E\ncour"),
    *[
        make_programme("invalid", district)
        for district in ("0", "21", "75011", "1er", None)
    ],
    make_programme("no total", "7", None),
    make_programme("fraction", "1.5", "3"),
]
EXPECTED_SILVER_HOUSING = [
    (18.0, 6),
    (18.0, 6),
    (1.0, 24),
    (20.0, -8),
    (7.0, None),
    (1.5, 3),
]

REGISTER_FILE = "valeurs_foncieres.csv.gz"
HOUSING_FILE = "logements_sociaux.csv"
VALID_FILES = {
    REGISTER_FILE: make_register_file(REGISTER_ROWS),
    HOUSING_FILE: make_housing_file(HOUSING_ROWS),
}


@pytest.fixture
def bronze(tmp_path_factory):
    """Return a factory that builds a bronze directory from VALID_FILES plus overrides (None omits a file)."""

    def make_bronze_dir(overrides: dict[str, bytes | None]) -> str:
        bronze_dir = tmp_path_factory.mktemp("bronze")
        for name, content in (VALID_FILES | overrides).items():
            if content is not None:
                (bronze_dir / name).write_bytes(content)
        return str(bronze_dir)

    return make_bronze_dir


def test_downstream_district_filter_does_not_fail_on_dropped_rows(spark, tmp_path):
    register_df = inputs.register(spark, write_tables(tmp_path, register=REGISTER_ROWS))
    assert clean_sales(register_df).filter("arrondissement = 56").count() == 1


def test_district_code_check_flags_blocking_codes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, register=[*REGISTER_ROWS, make_sale(code_commune="751AB")]
    )
    blocking_df = district_code_check(spark, data_dir).filter("blocks_run")
    assert_rows_equal(blocking_df, [("751AB", None, "unreadable", 1, 1, True)])


def test_export_quarantines_unparseable_district_without_writing_silver(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, register=[*REGISTER_ROWS, make_sale(code_commune="751XX")]
    )
    assert_rows_equal(written_sales(spark, data_dir, tmp_path), EXPECTED_SILVER_SALES)
    quarantined_df = Table(spark, tmp_path / "reports/unexported_sales").read()
    assert_rows_equal(quarantined_df.select("code_commune"), [("751XX",)])
    assert not (tmp_path / "silver").exists()


def test_french_formatted_sales_are_repaired_and_can_be_cleaned(spark, tmp_path):
    register = [
        make_sale("all three", "1 000,5 €", "2,5m²", date_mutation="5/3/2021"),
        *[make_sale("repeated", "1 000", 10)] * 2,
        make_sale("still zero", "0,0"),
        make_sale("still undated", area="45,5", date_mutation="30/02/2021"),
        *[
            make_sale("beyond mending", price)
            for price in ("12f", "95_000", "1,0,0", "5 m²", "5€€", "NA")
        ],
        make_sale("sound", " 100 "),
        make_sale("elsewhere", "1,5", code_departement="01"),
    ]
    for _ in ("first run", "rerun"):
        repaired_df = transactions_repair(
            spark, write_tables(tmp_path, register=register), tmp_path
        )
    assert_rows_equal(
        repaired_df.select("id_mutation", "valeur_fonciere", "mended", "recovered"),
        [
            ("all three", 1000.5, "date,price,area", True),
            *[("repeated", 1000.0, "price", True)] * 2,
            ("still zero", 0.0, "price", False),
            ("still undated", 500_000.0, "area", False),
        ],
    )
    recovered_df = inputs.register(spark, f"{tmp_path}/repaired")
    assert recovered_df.count() == 3
    cleaned_df = clean_sales(recovered_df).select("annee_mutation", "prix_m2")
    assert_rows_equal(cleaned_df, [(2021, 400.2), (2021, 100.0)])


def test_funnel_stage_counts(spark):
    register_df = make_dataframe(spark, inputs.register, REGISTER_ROWS)
    housing_df = make_dataframe(spark, inputs.housing, HOUSING_ROWS)
    assert rows_of(compute_register_funnel(register_df)) == [
        ("transactions", 15, 2, 9, 6)
    ]
    assert rows_of(compute_housing_funnel(housing_df)) == [("social_housing", 12, 1, 6)]


def test_clean_sales_is_invariant_to_order_duplicates_and_partitioning(spark):
    shuffled = random.Random(0).sample(REGISTER_ROWS * 3, k=len(REGISTER_ROWS) * 3)
    expected = rows_of(
        clean_sales(make_dataframe(spark, inputs.register, REGISTER_ROWS))
    )
    assert_rows_equal(
        clean_sales(make_dataframe(spark, inputs.register, shuffled).repartition(5)),
        expected,
    )


def test_rebuilding_one_department_leaves_others_unchanged(spark, tmp_path):
    def make_register_df(price: int):
        rows = [make_sale(price=price, code_departement=code) for code in ("75", "01")]
        return make_dataframe(spark, inputs.register, rows)

    sales = NationalSales(spark, str(tmp_path))
    sales.rebuild(make_register_df(50))
    sales.rebuild(make_register_df(100), department="01")
    assert_rows_equal(
        sales.read().select("code_departement", "prix_m2"), [("75", 1.0), ("01", 2.0)]
    )
    assert sales.read("01").count() == 1


def test_every_validated_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    housing_df = inputs.housing(spark, awkward_dir)
    tables = validate_and_quarantine(
        housing_df, get_housing_error_conditions(), str(tmp_path)
    )
    accepted, quarantined = map(rows_of, map(tables.read_part, (ACCEPTED, QUARANTINED)))
    assert not any(row[-1] for row in accepted) and all(row[-1] for row in quarantined)
    assert_rows_equal([row[:-1] for row in accepted + quarantined], rows_of(housing_df))
