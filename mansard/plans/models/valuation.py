"""Estimate dwelling prices from past sales.

The log price per m² is a location effect plus a linear effect of size, type and date. Slopes are
fitted within communes, so they do not absorb differences between locations. The location effect is
estimated hierarchically, from the country down to small grid cells. Each level is shrunk towards
its parent, more strongly when it has few sales. The model is a set of tables applied with joins.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.dates import years_since_2020
from mansard.functions.geo import has_valid_coordinates, to_grid_cell
from mansard.functions.numbers import null_to_zero
from mansard.operators.levels import lookup_levels
from mansard.operators.skew import lookup_join
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.models import TEST_YEAR
from mansard.plans.silver.deeds import read_home_sales
from mansard.schemas import HOUSE
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import Table

FEATURES = ("log_area", "is_house", "years")

# Sales priced more than this factor above or below their commune's median get a negligible weight.
MAX_PRICE_RATIO = 2.5
OUTLIER_WEIGHT = 1e-6

# Area (m²) and years since 2020 are clamped to these ranges to limit linear extrapolation.
AREA_RANGE = (8.0, 1000.0)
YEAR_RANGE = (-30.0, 30.0)

# Keeps the estimate finite and positive even for an extreme area.
LOG_PRICE_RANGE = (-700.0, 700.0)

# L2 penalty that shrinks the slopes towards zero when there are few sales.
RIDGE = 1.0

# Prior weight of the parent estimate at each location level, as an equivalent number of sales.
PRIOR_SALES = {
    "country": 0.0,
    "department": 2.0,
    "commune": 0.7,
    "vicinity": 12.0,
    "block": 8.0,
}


def _location_keys() -> dict[str, Column]:
    """Return a sale's join key for each location level, null where the location is unknown."""

    def grid_cell_key(cells_per_degree: int) -> Column:
        key = F.concat_ws("/", "code_commune", *to_grid_cell(cells_per_degree))
        return F.when(has_valid_coordinates(), key)

    keys = {
        "country": F.lit(""),
        "department": F.col("code_departement"),
        "commune": F.col("code_commune"),
        "vicinity": grid_cell_key(128),
        "block": grid_cell_key(1024),
    }
    return {level: F.concat(F.lit(f"{level}:"), key) for level, key in keys.items()}


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1]))


def _with_features(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "log_area": F.log(_clamp(F.col("area"), AREA_RANGE)),
            "is_house": (F.col("type_local") == HOUSE).cast("double"),
            "years": _clamp(years_since_2020("sale_date"), YEAR_RANGE),
        }
    )


def _linear_effect(slopes: list[float]) -> Column:
    return sum(
        F.col(name) * slope for name, slope in zip(FEATURES, slopes, strict=True)
    )


def _fit_slopes(sales: DataFrame) -> list[float]:
    """Fit a ridge regression on pooled within-commune covariances, collecting only one row."""
    pairs = list(product(FEATURES, [*FEATURES, "log_price"]))
    scatter_terms = [
        (F.covar_pop(a, b) * F.count("*")).alias(f"{a}_{b}") for a, b in pairs
    ]
    pooled = (
        sales.groupBy("code_commune")
        .agg(*scatter_terms)
        .agg(*[null_to_zero(F.sum(f"{a}_{b}")) for a, b in pairs])
        .first()
    )
    sums = np.reshape(pooled, (len(FEATURES), -1))
    return np.linalg.solve(
        sums[:, :-1] + RIDGE * np.eye(len(FEATURES)), sums[:, -1]
    ).tolist()


@dataclass(frozen=True, eq=False)
class PriceModel:
    """Fitted slopes, plus total ``weight`` and weighted residual sum (``level``) per ``place``."""

    slopes: list[float]
    places: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Fit the model on home sales. The input is scanned several times."""
        commune_key = ["code_commune"]
        is_inlier = F.abs(F.log("prix_m2") - F.log("median_prix_m2")) <= math.log(
            MAX_PRICE_RATIO
        )
        medians = compute_median_prices(sales, commune_key, store=False)
        sales = lookup_join(_with_features(sales), medians, commune_key, store=False)
        sales = sales.withColumn("log_price", F.log("prix_m2"))
        slopes = _fit_slopes(sales.filter(is_inlier))

        weight = F.when(is_inlier, 1.0).otherwise(OUTLIER_WEIGHT)
        places = (
            sales.select(
                F.explode(F.array(*_location_keys().values())).alias("place"),
                weight.alias("weight"),
                (weight * (F.col("log_price") - _linear_effect(slopes))).alias("level"),
            )
            .dropna(subset="place")
            .groupBy("place")
            .agg(F.sum("weight").alias("weight"), F.sum("level").alias("level"))
        )
        return cls(slopes, places)

    def save(self, path: str) -> None:
        """Save the model as a single table, overwriting any existing model."""
        spark = self.places.sparkSession
        slopes = create_small_dataframe(spark, [(self.slopes,)], "slopes array<double>")
        Table(spark, path).replace(
            self.places.unionByName(slopes, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model from ``path``."""
        model_df = Table(spark, path).read()
        slopes = model_df.filter(F.col("place").isNull()).first()["slopes"]
        return cls(slopes, model_df.filter(F.col("place").isNotNull()).drop("slopes"))

    def estimate(self, homes: DataFrame) -> DataFrame:
        """Add ``estimated_price``, null only if the model is empty. Actual prices are not used."""
        joined = lookup_levels(
            _with_features(homes), self.places, "place", _location_keys()
        )
        location_effect = F.lit(0.0)
        for name, prior in PRIOR_SALES.items():
            location_effect = F.try_divide(
                null_to_zero(f"{name}.level") + location_effect * prior,
                null_to_zero(f"{name}.weight") + prior,
            )
        log_price = location_effect + _linear_effect(self.slopes) + F.log("area")
        estimate = F.when(
            location_effect.isNotNull(), F.exp(_clamp(log_price, LOG_PRICE_RANGE))
        )
        return joined.select(*homes.columns, estimate.alias("estimated_price"))


def price_estimate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the price model on sales before 2024, save it, and score the remaining sales."""
    sales = read_home_sales(spark, data_dir)
    sales = materialize(
        sales.drop("id_parcelle", "lot1_numero", "adresse_nom_voie", "rooms")
    )
    is_train = F.year("sale_date") < TEST_YEAR
    path = f"{get_output_dir(spark, out_dir)}/models/price"
    PriceModel.fit(sales.filter(is_train)).save(path)
    predictions = PriceModel.load(spark, path).estimate(sales.filter(~is_train))
    return predictions.select("id_mutation", "price", "estimated_price")
