"""Forecast each district's quarterly median price one year ahead.

The forecast extrapolates from the district's median for the last full year, using a damped trend
fitted on all earlier quarters. The discount factor for older quarters and the trend damping factor
are selected by backtesting: each historical year is forecast from the years before it.

Spark aggregates the sales to one median per district and quarter; the model uses only these.
"""

from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.numbers import null_to_zero
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.models import TEST_YEAR
from mansard.plans.silver.transactions import read_priced_sales
from mansard.schemas import PARIS_DISTRICTS
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import materialize

QUARTERS = (1, 2, 3, 4)
WHOLE_YEAR = 0

# Hyperparameter grid for the backtest. Ties go to the first, most conservative combination.
DISCOUNT_FACTORS = (1.0, 0.85, 0.7)
DAMPING_FACTORS = (0.0, 0.5, 0.7, 0.8, 0.9, 0.98)


class TrendModel(NamedTuple):
    """Trend model with quarterly discount factor ``memory`` and damping factor ``persistence``."""

    memory: float
    persistence: float

    def forecast(self, medians: pd.DataFrame, year: int) -> pd.DataFrame:
        """Return the log price ``forecast`` for each quarter of ``year`` from prior ``medians``."""
        history = medians[medians["year"] < year]
        is_base = (history["year"] == year - 1) & (history["quarter"] == WHOLE_YEAR)
        base = history[is_base].set_index("arrondissement")["log_price"]
        trend = self._trends(history[history["quarter"] != WHOLE_YEAR], year).reindex(
            base.index
        )
        forecasts = {}
        for quarter in QUARTERS:
            # The midpoint of Q1 is 2.5 quarters after the midpoint of the previous year.
            damped_steps = (1 - self.persistence ** (quarter + 1.5)) / (
                1 - self.persistence
            )
            forecasts[quarter] = (
                base + trend.fillna(0) * self.persistence * damped_steps
            )
        return pd.concat(forecasts, names=["quarter"]).rename("forecast").reset_index()

    def _trends(self, quarters: pd.DataFrame, year: int) -> pd.Series:
        """Estimate each district's change in log price per quarter.

        Each weighted least-squares slope is shrunk towards the citywide slope. Shrinkage is
        stronger when the between-district variance is small relative to the noise.
        """
        district = quarters["arrondissement"]
        time = (quarters["year"] - year) * 4 + quarters["quarter"]
        weight = quarters["n_sales"] * self.memory**-time

        def weighted_sum(values: pd.Series) -> pd.Series:
            return (weight * values).groupby(district).sum()

        def demean(values: pd.Series) -> pd.Series:
            return values - district.map(weighted_sum(values) / weighted_sum(1))

        t, y = demean(time), demean(quarters["log_price"])
        s_tt = weighted_sum(t * t)
        s_ty = weighted_sum(t * y)
        dof = len(quarters) - 2 * district.nunique()
        if dof <= 0 or not s_tt.sum():
            return s_tt * 0
        city_slope = s_ty.sum() / s_tt.sum()
        district_slope = (s_ty / s_tt).fillna(0)
        residual_var = max((weighted_sum(y * y) - district_slope * s_ty).sum(), 0) / dof
        between_var = (
            max((s_tt * (district_slope - city_slope) ** 2 - residual_var).sum(), 0)
            / s_tt.sum()
        )
        reliability = (between_var * s_tt / (between_var * s_tt + residual_var)).fillna(
            0
        )
        return city_slope + reliability * (district_slope - city_slope)


def select_model_by_backtest(medians: pd.DataFrame) -> TrendModel:
    """Backtest on ``medians`` and return the model with the lowest sales-weighted absolute log error."""

    def compute_error(model: TrendModel, year: int) -> float:
        joined = model.forecast(medians, year).merge(medians[medians["year"] == year])
        return (
            joined["n_sales"] * (joined["forecast"] - joined["log_price"]).abs()
        ).sum()

    years = sorted(set(medians["year"]) & set(medians["year"] + 1))
    models = [
        TrendModel(*params) for params in product(DISCOUNT_FACTORS, DAMPING_FACTORS)
    ]
    return min(
        models, key=lambda model: sum(compute_error(model, year) for year in years)
    )


def forecast_prices(sales: DataFrame, year: int = TEST_YEAR) -> DataFrame:
    """Forecast each quarter of ``year`` from earlier years and join the actual prices."""
    keys = ["arrondissement", "year", "quarter"]
    valid_sales = sales.withColumnRenamed("annee_mutation", "year").where(
        F.col("arrondissement").between(*PARIS_DISTRICTS) & (F.col("year") <= year)
    )
    quarter = F.explode(F.array(F.quarter("date_mutation"), F.lit(WHOLE_YEAR)))
    medians = materialize(
        compute_median_prices(valid_sales.withColumn("quarter", quarter), keys)
    )

    history = medians.where(F.col("year") < year).withColumn(
        "log_price", F.log("median_prix_m2")
    )
    history = history.toArrow().to_pandas().sort_values(keys)
    rows = list(
        select_model_by_backtest(history)
        .forecast(history, year)
        .itertuples(index=False)
    )
    forecasts = create_small_dataframe(
        sales.sparkSession, rows, "quarter int, arrondissement long, log double"
    )
    actuals = medians.where(F.col("year") == year)
    return forecasts.join(actuals, ["arrondissement", "quarter"], "left").select(
        "arrondissement",
        F.make_date(F.lit(year), F.col("quarter") * 3 - 2, F.lit(1)).alias(
            "quarter_start"
        ),
        null_to_zero("n_sales").alias("n_sales"),
        F.col("median_prix_m2").alias("actual_prix_m2"),
        F.exp("log").alias("forecast_prix_m2"),
    )


def district_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each district's quarterly median price for 2024 and compare it with actuals."""
    return forecast_prices(read_priced_sales(spark, data_dir))
