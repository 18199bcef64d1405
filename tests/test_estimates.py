"""Compare sketch estimates and samples with exact results."""

import math

import pytest

from mansard.plans.market import estimates
from mansard.plans.silver.deeds import read_home_sales
from mansard.specifications import load_specification
from tests.brute_force import run_specification
from tests.comparison import assert_rows_equal, rows_of, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sales = run_specification("home_sales", data_dir)
    prices_by_department = {
        None: sales["prix_m2"],
        **dict(list(sales.groupby("code_departement")["prix_m2"])),
    }
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row.code_departement: row.n_sales for row in actual} == {
        department: len(prices) for department, prices in prices_by_department.items()
    }
    for department, n_sales, *deciles in actual:
        assert deciles == sorted(deciles)
        for p, estimate in zip([0.1, 0.5, 0.9], deciles):
            assert (prices_by_department[department] < estimate).sum() <= (
                p + 0.01
            ) * n_sales + 1
            assert (prices_by_department[department] <= estimate).sum() >= (
                p - 0.01
            ) * n_sales - 1


def test_distinct_parcel_and_deed_counts_are_within_five_percent(spark, data_dir):
    sql = load_specification("exact_distinct_parcels")
    exact_counts = {row[:3]: row[3:] for row in rows_of(run_sql(sql, data_dir))}
    approx_df = estimates.approx_distinct_parcels(spark, data_dir)
    approx_counts = {row[:3]: row[3:] for row in rows_of(approx_df)}
    assert approx_counts.keys() == exact_counts.keys()
    for group, counts in exact_counts.items():
        assert approx_counts[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_sketch_estimates_are_invariant_to_order_duplicates_and_batching(spark):
    register_df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "'75' AS code_departement",
        "'2021-01-01' AS date_mutation",
        "CAST(id AS STRING) AS id_mutation",
        "CAST(id DIV 50 AS STRING) AS id_parcelle",
    )
    full_sketches = estimates.build_parcel_sketches(register_df)
    batch_sketches = estimates.build_parcel_sketches(
        register_df.where("id_mutation < '4'").repartition(3)
    ).union(estimates.build_parcel_sketches(register_df.where("id_mutation > '2'")))
    expected = rows_of(estimates.combine_sketches(full_sketches).drop("n_rows"))
    assert_rows_equal(
        estimates.combine_sketches(batch_sketches).drop("n_rows"), expected
    )
    assert expected[0][2:] == pytest.approx((1200, 60_000), rel=0.05)


def test_duplicate_count_uses_distinct_estimate_within_three_percent(spark, data_dir):
    sql = load_specification("exact_distinct_rows")
    exact_counts = {row[:2]: row[2] for row in rows_of(run_sql(sql, data_dir))}
    actual = estimates.approx_duplicate_count(spark, data_dir).collect()
    assert (
        len(actual) == len(exact_counts)
        and {row[:2] for row in actual} == exact_counts.keys()
    )
    for department, n_rows, approx_distinct, approx_duplicates in actual:
        assert approx_distinct == pytest.approx(
            exact_counts[department, n_rows], rel=0.03, abs=2
        )
        assert 0 <= approx_duplicates == n_rows - approx_distinct < n_rows


def test_stratified_sample_has_exact_sizes_and_is_unbiased_and_deterministic(
    spark, data_dir
):
    strata_cols = ["code_departement", "type_local"]
    sample = estimates.stratified_sales_sample(spark, data_dir).toPandas()
    sample_by_stratum = dict(list(sample.groupby(strata_cols)))
    for key, sales in run_specification("home_sales", data_dir).groupby(strata_cols):
        sampled_sales = sales[
            sales["id_mutation"].isin(sample_by_stratum[key]["id_mutation"])
        ]
        assert (
            len(sampled_sales)
            == len(sample_by_stratum[key])
            == math.ceil(len(sales) / 10)
        )
        assert sample_by_stratum[key]["sample_weight"].sum() == pytest.approx(
            len(sales)
        )
        if len(sales) >= 1000:
            for column in ("prix_m2", "sale_date"):
                assert (
                    0.4 < (sampled_sales[column] <= sales[column].median()).mean() < 0.6
                )
    resampled_df = estimates.stratified_sample(
        read_home_sales(spark, data_dir).repartition(7)
    )
    assert {row.id_mutation for row in resampled_df.collect()} == set(
        sample["id_mutation"]
    )
