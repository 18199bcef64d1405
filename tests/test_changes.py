"""Test table updates with replayed, late-arriving, interrupted and duplicate batches."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mansard.plans.changes.incremental import IncrementalSales
from mansard.plans.changes.programmes import CurrentProgrammes, housing_latest_merge
from mansard.plans.changes.revisions import (
    DistrictPrices,
    StoredRegister,
    transactions_revision_merge,
)
from mansard.sources import inputs
from tests.builders import (
    make_dataframe,
    parse_utc_timestamp,
    make_programme,
    make_revision,
    make_sale,
    make_tombstone,
    write_tables,
)
from tests.comparison import assert_rows_equal, rows_of


def test_incremental_load_resumes_after_failure(spark, tmp_path):
    rows = [
        make_sale("first", 100, received_at=parse_utc_timestamp("2021-12-31T23:59")),
        make_sale("sent again", "100.0", received_at=parse_utc_timestamp("2022-01-01")),
        make_sale(
            "second",
            200,
            type_local=None,
            received_at=parse_utc_timestamp("2022-06-01"),
        ),
        make_sale(
            "sent again",
            200,
            type_local="NA",
            received_at=parse_utc_timestamp("2023-06-01"),
        ),
        make_sale(
            "unreadable",
            300,
            code_commune="751XX",
            received_at=parse_utc_timestamp("2023-06-01"),
        ),
    ]
    register = inputs.register(spark, write_tables(tmp_path / "in", register=rows))
    price = F.col("valeur_fonciere")
    failing_price = F.when(
        F.col("id_mutation") == "second", F.raise_error("stop")
    ).otherwise(price)
    sales = IncrementalSales(spark, str(tmp_path / "out"))

    with pytest.raises(PySparkException):
        sales.load_by_year(register.withColumn("valeur_fonciere", failing_price))
    assert sales.table.finished_batches() == {"2021"} and sales.read().count() == 1

    for _ in ("resumed", "repeated"):
        sales.load_by_year(register)
        assert_rows_equal(
            sales.read().select("prix_m2", "batch_year"), [(2.0, 2021), (4.0, 2022)]
        )
        assert_rows_equal(
            sales.set_aside().select("code_commune", "batch_year"), [("751XX", 2023)]
        )


def test_incremental_load_picks_up_new_rows_in_loaded_years(spark, tmp_path):
    def make_received_sale(price: int, received_date: str) -> dict:
        return make_sale(
            price=price, area=1, received_at=parse_utc_timestamp(received_date)
        )

    rows = [make_received_sale(1, "2021-02-01"), make_received_sale(2, "2022-02-01")]
    sales = IncrementalSales(spark, str(tmp_path))
    sales.load_by_year(make_dataframe(spark, inputs.register, rows))
    rows += [
        make_received_sale(3, "2022-11-01"),
        make_received_sale(1, "2022-11-01"),
        make_received_sale(2, "2021-11-01"),
    ]
    for _ in ("with the new rows", "unchanged"):
        sales.load_by_year(make_dataframe(spark, inputs.register, rows))
        actual_df = sales.read().select("prix_m2", "batch_year")
        assert_rows_equal(actual_df, [(1.0, 2021), (2.0, 2021), (3.0, 2022)])
        assert sales.table.version() == 4


def test_merges_multi_batch_revisions_and_new_register_rows(spark, tmp_path):
    part1, part2, part3 = (make_revision(5, "a", price=price) for price in (1, 2, 3))
    runs = [
        ([make_sale("a", 0)], [part1, make_revision(6, "b")]),
        ([make_sale("a", 0)], [part2, make_tombstone(6, "b")]),
        ([make_sale("a", 0), make_sale("c", 9)], [part1, part2, part2, part3]),
        ([make_sale("a", 0), make_sale("c", 9)], [part1, part2, part2, part3]),
    ]
    prices = []
    for register, revisions in runs:
        data_dir = write_tables(tmp_path / "in", register=register, revisions=revisions)
        merged_df = transactions_revision_merge(spark, data_dir, tmp_path / "out")
        prices.append(sorted(row.valeur_fonciere for row in merged_df.collect()))
    assert prices == [[1, 500_000], [1, 2], [1, 2, 2, 3, 9], [1, 2, 2, 3, 9]]


def test_older_revision_does_not_overwrite_newer_revision(spark, tmp_path):
    register = StoredRegister(spark, str(tmp_path))
    register.create(
        make_dataframe(
            spark,
            inputs.register,
            [make_sale(deed_id, 1) for deed_id in ("a", "a", "b", "c")],
        )
    )
    newer = [make_revision(5, "a", price=5)] * 2 + [
        make_tombstone(6, "b"),
        make_revision(7, "d", price=7),
    ]
    older = [
        make_revision(2, "a", price=2),
        make_revision(3, "b", price=3),
        make_tombstone(4, "d"),
    ]
    expected = [("a", "5"), ("a", "5"), ("c", "1"), ("d", "7")]

    def read_current_prices():
        return register.read().select("id_mutation", "valeur_fonciere")

    for batch in (newer, newer):
        register.merge(make_dataframe(spark, inputs.revisions, batch))
        assert_rows_equal(read_current_prices(), expected)
    register.compact()
    register.merge(make_dataframe(spark, inputs.revisions, older))
    assert_rows_equal(read_current_prices(), expected)
    register.merge(
        make_dataframe(spark, inputs.revisions, [make_revision(8, "b", price=8)])
    )
    assert_rows_equal(read_current_prices(), [*expected, ("b", "8")])


def test_refresh_rewrites_only_groups_affected_by_revisions(spark, tmp_path):
    rows = [
        make_sale(f"in {district}", 100, 1, code_commune=f"7510{district}")
        for district in (1, 2, 3)
    ]
    register = make_dataframe(spark, inputs.register, rows)
    moved = make_revision(1, "in 2", price=300, area=1, code_commune="75104")
    added = make_revision(2, "new", price=200, area=1, code_commune="75103")
    prices = DistrictPrices(spark, str(tmp_path))
    prices.build(register)

    unchanged_row = (1, 2021, 1, 100.0, 1, 100.0)
    updated_row = (3, 2021, 2, 150.0, 1, 100.0)
    for _ in ("once", "again"):
        prices.refresh(
            register, make_dataframe(spark, inputs.revisions, [moved, added])
        )
        assert_rows_equal(
            prices.table.read(),
            [unchanged_row, updated_row, (4, 2021, 1, 300.0, None, None)],
        )
    last_write = spark.read.parquet(prices.table.log.folders()[-1]).select(
        "arrondissement"
    )
    assert sorted(rows_of(last_write)) == [(2,), (3,), (4,)]

    prices.refresh(
        register,
        make_dataframe(
            spark, inputs.revisions, [moved, added, make_tombstone(3, "in 2")]
        ),
    )
    assert_rows_equal(prices.table.read(), [unchanged_row, updated_row])


def test_merge_ignores_late_arriving_stale_programme_version(spark, tmp_path):
    first_batch = [
        make_programme("a", total=None, date_maj="2023-01-01"),
        make_programme("b"),
        make_programme("NA"),
    ]
    late_batch = [
        make_programme("a", total="99", date_maj="2020-01-01"),
        make_programme("b", total="11"),
    ]
    programmes = CurrentProgrammes(spark, str(tmp_path))
    for batch_id, batch in [
        ("first", first_batch),
        ("late", late_batch),
        ("first", first_batch),
    ]:
        programmes.merge(make_dataframe(spark, inputs.housing, batch), batch_id)
    current_df = programmes.table.read().select("identifiant", "nb_logmt_total_finance")
    assert_rows_equal(current_df, [("a", None), ("b", 11)])
    assert programmes.unidentified.read().count() == 1


def test_merge_rerun_picks_up_source_changes(spark, tmp_path):
    for total in (1, 2):
        data_dir = write_tables(
            tmp_path / "in", housing=[make_programme(total=str(total))]
        )
        merged_df = housing_latest_merge(spark, data_dir, tmp_path / "out")
        assert rows_of(merged_df.select("nb_logmt_total_finance")) == [(total,)]
