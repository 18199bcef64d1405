"""Least-squares fits per department, solved from sufficient statistics aggregated in Spark."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.dates import years_since_2020
from mansard.plans.market.resales import find_resales
from mansard.plans.silver.deeds import read_home_sales

# Predictors are treated as collinear when their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_hedonic(
    sales: DataFrame, min_prix_m2: float = 100, min_sales: int = 30
) -> DataFrame:
    """Fit log price = intercept + area_elasticity * log area + yearly_trend * years since 2020.

    One model per department and dwelling type is solved from means and covariances. Sales at token
    prices (below ``min_prix_m2``) are excluded. Estimates are null if either predictor is constant
    or the two are collinear.
    """
    keys = ["code_departement", "type_local"]
    training_data = sales.where(F.col("prix_m2") >= min_prix_m2).select(
        *keys,
        F.log("price").alias("p"),
        F.log("area").alias("a"),
        years_since_2020("sale_date").alias("t"),
    )
    covariance_pairs = ("aa", "at", "tt", "ap", "tp", "pp")
    moments = training_data.groupBy(*keys).agg(
        F.count("*").alias("n_sales"),
        *[F.avg(name).alias(name) for name in "pat"],
        *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
        ((F.min("a") < F.max("a")) & (F.min("t") < F.max("t"))).alias("both_vary"),
    )
    aa, at, tt, ap, tp, pp = map(F.col, covariance_pairs)
    determinant = aa * tt - at * at
    divisor = F.when(
        F.col("both_vary") & (determinant > aa * tt * COLLINEARITY_TOLERANCE),
        determinant,
    )
    elasticity = (ap * tt - tp * at) / divisor
    trend = (tp * aa - ap * at) / divisor
    return moments.where(F.col("n_sales") >= min_sales).select(
        *keys,
        "n_sales",
        (F.col("p") - elasticity * F.col("a") - trend * F.col("t")).alias("intercept"),
        elasticity.alias("area_elasticity"),
        trend.alias("yearly_trend"),
        F.sqrt(F.abs(pp - elasticity * ap - trend * tp)).alias("rmse"),
    )


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic regression of price on area and time per department and dwelling type."""
    return fit_hedonic(read_home_sales(spark, data_dir))


def fit_repeat_sales_index(resales: DataFrame, max_ratio: float = 2.0) -> DataFrame:
    """Fit a yearly repeat-sales price index, with base 100 in each department's first year.

    Uses the regression of Bailey, Muth and Nourse (1963). Resales in the same calendar year, or
    whose price changes by more than a factor of ``max_ratio``, are excluded. The fit needs only the
    count and summed log ratio per year pair, so each department's task receives one row per pair.
    """
    year_pairs = (
        resales.where(F.col("price_ratio").between(1 / max_ratio, max_ratio))
        .groupBy(
            "code_departement",
            F.year(F.date_sub("sale_date", "days_held")).alias("bought"),
            F.year("sale_date").alias("sold"),
        )
        .agg(F.count("*").alias("n"), F.sum(F.log("price_ratio")).alias("gain"))
        .where(F.col("bought") < F.col("sold"))
    )

    def fit_department(group_key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        years = np.union1d(pairs["bought"], pairs["sold"])
        indices = np.searchsorted(years, pairs["sold"]), np.searchsorted(
            years, pairs["bought"]
        )
        counts, log_returns = np.zeros((2, len(years), len(years)))
        counts[indices], log_returns[indices] = pairs["n"], pairs["gain"]
        counts = counts + counts.T
        log_returns = log_returns - log_returns.T

        connected = years == years[0]
        while (frontier := counts[connected].any(axis=0) & ~connected).any():
            connected |= frontier
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = np.diag(counts.sum(axis=1)) - counts
        log_index = np.where(connected, 0.0, np.nan)
        log_index[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)], log_returns.sum(axis=1)[free_idx]
        )
        return pd.DataFrame(
            {
                "code_departement": group_key[0],
                "sale_year": years,
                "n_pairs": counts.sum(axis=1).astype("int64"),
                "price_index": 100 * np.exp(log_index),
            }
        )

    schema = "code_departement string, sale_year int, n_pairs long, price_index double"
    return year_pairs.groupBy("code_departement").applyInPandas(fit_department, schema)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly price index per department from repeat sales of the same dwellings."""
    return fit_repeat_sales_index(find_resales(read_home_sales(spark, data_dir)))
