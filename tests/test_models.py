"""Compare model fits with NumPy on the full dataset and evaluate predictions on held-out sales."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mansard.plans.models import forecast, regressions, rooms, segments, valuation
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.transactions import read_priced_sales
from mansard.sources.literals import create_small_dataframe
from tests.brute_force import find_components, run_specification
from tests.builders import make_sale, write_tables
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_hedonic_fit(spark, data_dir):
    sales = run_specification("home_sales", data_dir).query("prix_m2 >= 100")
    expected = []
    for key, group in sales.groupby(["code_departement", "type_local"]):
        if len(group) >= 30:
            years = (group["sale_date"] - pd.Timestamp("2020-01-01")).dt.days / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(group)), np.log(group["area"]), years]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, np.log(group["price"])
            )
            expected.append(
                (*key, len(group), *coefficients.tolist(), math.sqrt(rss / len(group)))
            )
    assert expected
    assert_rows_equal(regressions.hedonic_price_model(spark, data_dir), expected)


def test_hedonic_fit_is_null_when_rank_deficient(spark, tmp_path):
    constant_area_rows = [
        make_sale(f"a{n}", 9000 + n, date_mutation=f"2021-03-{n + 1}")
        for n in range(30)
    ]
    collinear_rows = [
        make_sale(f"b{n}", 9000 + n, area, date_mutation=day, type_local="Maison")
        for n, (area, day) in enumerate([(30, "2020-01-01"), (31, "2021-01-01")] * 15)
    ]
    data_dir = write_tables(tmp_path, register=constant_area_rows + collinear_rows)
    expected = [
        ("75", property_type, 30, None, None, None, None)
        for property_type in ("Appartement", "Maison")
    ]
    assert_rows_equal(regressions.hedonic_price_model(spark, data_dir), expected)


def test_repeat_sales_index(spark, data_dir):
    pairs = run_specification("repeat_sales", data_dir).query("0.5 <= price_ratio <= 2")
    purchase_year = (
        pairs["sale_date"] - pd.to_timedelta(pairs["days_held"], unit="D")
    ).dt.year
    pairs = pairs.assign(bought=purchase_year, sold=pairs["sale_date"].dt.year).query(
        "bought < sold"
    )
    expected = []
    for department, group in pairs.groupby("code_departement"):
        component_by_year = find_components(zip(group["bought"], group["sold"]))
        years = sorted(component_by_year)
        design_matrix = np.column_stack(
            [
                (group["sold"] == year) * 1.0 - (group["bought"] == year)
                for year in years
            ]
        )
        log_levels = [
            0.0,
            *np.linalg.lstsq(design_matrix[:, 1:], np.log(group["price_ratio"]))[0],
        ]
        for year, log_level, column in zip(years, log_levels, design_matrix.T):
            price_index = (
                100 * math.exp(log_level)
                if component_by_year[year] == years[0]
                else None
            )
            expected.append((department, year, np.count_nonzero(column), price_index))
    assert_rows_equal(regressions.repeat_sales_index(spark, data_dir), expected)


def test_valuations_beat_department_median_and_match_saved_model(
    spark, sample_dir, tmp_path
):
    sales = run_specification("home_sales", sample_dir).set_index("id_mutation")
    train = sales.query("sale_date < '2024'")
    holdout = sales.query("sale_date >= '2024'")
    medians = holdout["code_departement"].map(
        train.groupby("code_departement")["prix_m2"].median()
    )
    baseline = medians.fillna(train["prix_m2"].median()) * holdout["area"]

    valuations_df = valuation.price_estimate_model(spark, sample_dir, tmp_path)
    estimates = valuations_df.toPandas().set_index("id_mutation")["estimated_price"]
    assert sorted(estimates.index) == sorted(holdout.index)
    errors = [
        (predicted / holdout["price"] - 1).abs().median()
        for predicted in (estimates, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]

    holdout_df = read_home_sales(spark, sample_dir).where("year(sale_date) >= 2024")
    model = valuation.PriceModel.load(spark, f"{tmp_path}/models/price")
    rescored_df = model.estimate(holdout_df.drop("price", "prix_m2"))
    assert_rows_equal(
        rescored_df.select("id_mutation", "estimated_price"),
        rows_of(valuations_df.drop("price")),
    )


def test_valuations_ignore_holdout_prices_and_handle_unseen_locations(spark, tmp_path):
    unseen_location = {"code_departement": "01", "code_commune": "01053"}
    rows = [
        make_sale("past", 500_000, date_mutation="2023-12-31"),
        make_sale("same place", 1, date_mutation="2024-01-01"),
        make_sale("unseen place", 9e9, date_mutation="2024-01-01", **unseen_location),
    ]
    valuations_df = valuation.price_estimate_model(
        spark, write_tables(tmp_path / "a", register=rows)
    )
    assert_rows_equal(
        valuations_df.drop("price"),
        [("same place", 500_000.0), ("unseen place", 500_000.0)],
    )
    holdout_only_dir = write_tables(tmp_path / "b", register=rows[2:])
    untrained_result_df = valuation.price_estimate_model(spark, holdout_only_dir)
    assert_rows_equal(untrained_result_df, [("unseen place", 9e9, None)])


def test_valuations_are_finite_for_edge_case_sales(spark, awkward_dir, hostile_session):
    estimates = valuation.price_estimate_model(spark, awkward_dir).toPandas()[
        "estimated_price"
    ]
    assert len(estimates) and np.isfinite(estimates).all() and (estimates > 0).all()


def test_room_predictions_beat_majority_class_baseline(spark, sample_dir):
    sales = run_specification("home_sales", sample_dir)
    train = sales.query("sale_date < '2024' and rooms >= 1")
    predictions = rooms.room_count_model(spark, sample_dir).toPandas()
    assert sorted(predictions["id_mutation"]) == sorted(
        sales.drop(train.index)["id_mutation"]
    )
    assert predictions["predicted_rooms"].between(1, 5).all()
    labelled = predictions.dropna(subset="known_rooms")
    baseline_accuracy = (
        labelled["known_rooms"] == train["rooms"].clip(upper=5).mode().min()
    ).mean()
    assert (
        labelled["known_rooms"] == labelled["predicted_rooms"]
    ).mean() >= baseline_accuracy + 0.25


def test_room_predictions_ignore_holdout_labels(spark, tmp_path):
    holdout_fields = {"date_mutation": "2024-01-01", "nombre_pieces_principales": "9"}
    rows = [
        make_sale("teaches", area=40, nombre_pieces_principales="2"),
        make_sale("huge house", area=1e9, type_local="Maison", **holdout_fields),
        make_sale("unknown", area=0.1, nombre_pieces_principales="0"),
    ]
    predictions_df = rooms.room_count_model(
        spark, write_tables(tmp_path, register=rows)
    )
    assert_rows_equal(predictions_df, [("huge house", 5, 2), ("unknown", None, 2)])


def test_kmeans_segments_converge_with_low_inertia(spark, data_dir):
    market = run_specification("commune_market_census", data_dir).query("n_sales >= 3")
    communes = market.merge(run_specification("communes", data_dir)).query(
        "logements > 0"
    )
    counts = communes.set_index("code_commune")[["logements", *segments.STOCK_SHARES]]
    counts = counts[np.isfinite(counts).all(axis=1)]
    actual = (
        segments.commune_segments(spark, data_dir).toPandas().set_index("code_commune")
    )
    assert sorted(actual.index) == sorted(counts.index)

    features = counts.div(counts["logements"], axis=0).assign(
        price=np.log(actual["median_prix_m2"])
    )
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(actual["segment"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        features - features.groupby(actual["segment"]).transform("mean"), axis=1
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    if len(actual) >= 100:
        assert centroids.index.tolist() == [0, 1, 2, 3, 4]
        assert centroids["price"].is_monotonic_increasing
        assert (assigned_distances**2).sum() <= (features**2).sum().sum() / 2


def test_forecast_error_is_comparable_to_prior_year_median_baseline(spark, data_dir):
    sales = run_specification("priced_sales", data_dir).query(
        "1 <= arrondissement <= 20"
    )
    prior_year_medians = (
        sales.query("annee_mutation == 2023")
        .groupby("arrondissement")["prix_m2"]
        .median()
    )
    expected = []
    for district in prior_year_medians.index:
        for quarter in range(1, 5):
            district_sales = sales.query(
                "arrondissement == @district and annee_mutation == 2024"
            )
            prices = district_sales[
                district_sales["date_mutation"].dt.quarter == quarter
            ]["prix_m2"]
            median = float(prices.median()) if len(prices) else None
            quarter_start = datetime.date(2024, quarter * 3 - 2, 1)
            expected.append((district, quarter_start, len(prices), median))
    forecast_df = forecast.district_price_forecast(spark, data_dir)
    assert_rows_equal(forecast_df.drop("forecast_prix_m2"), expected)

    labelled = forecast_df.toPandas().query("n_sales > 0")
    errors = [
        np.average(
            np.abs(np.log(predicted / labelled["actual_prix_m2"])),
            weights=labelled["n_sales"],
        )
        for predicted in (
            labelled["forecast_prix_m2"],
            labelled["arrondissement"].map(prior_year_medians),
        )
    ]
    assert errors[0] <= errors[1] + 0.04


def test_forecast_ignores_target_year_sales(spark, sample_dir):
    sales_df = read_priced_sales(spark, sample_dir)
    with_target_year_df, without_target_year_df = (
        forecast.forecast_prices(input_df).drop("n_sales", "actual_prix_m2")
        for input_df in (sales_df, sales_df.where(F.col("annee_mutation") < 2024))
    )
    assert_rows_equal(with_target_year_df, rows_of(without_target_year_df))


def test_forecast_follows_steady_trend(spark):
    rows = [
        (
            1,
            year,
            datetime.date(year, month, 1),
            100 * 1.002 ** ((year - 2022) * 12 + month),
        )
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    schema = (
        "arrondissement long, annee_mutation long, date_mutation date, prix_m2 double"
    )
    results = sorted(
        forecast.forecast_prices(create_small_dataframe(spark, rows, schema)).collect()
    )
    forecasts = [row.forecast_prix_m2 for row in results]
    assert forecasts == sorted(set(forecasts))
    assert all(
        100 * 1.002**19 < row.forecast_prix_m2 <= row.actual_prix_m2 for row in results
    )


def test_forecast_tracks_steep_upward_and_downward_trends(spark):
    rng = np.random.default_rng(0)
    annual_growth = {1: 1.10, 2: 1.10, 3: 0.90}
    rows = [
        (
            district,
            year,
            datetime.date(year, month, 1),
            100 * rate ** (year - 2020 + month / 12) * noise,
        )
        for district, rate in annual_growth.items()
        for year in range(2020, 2025)
        for month in range(1, 13)
        for noise in rng.lognormal(0, 0.01, 5).tolist()
    ]
    schema = (
        "arrondissement long, annee_mutation long, date_mutation date, prix_m2 double"
    )
    results = forecast.forecast_prices(
        create_small_dataframe(spark, rows, schema)
    ).collect()
    assert len(results) == 12
    assert all(
        row.forecast_prix_m2 == pytest.approx(row.actual_prix_m2, rel=0.02)
        for row in results
    )
