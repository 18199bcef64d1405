"""Price outlier detection and robust price estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.clipping import sigma_clip
from mansard.operators.quantiles import group_quantiles
from mansard.operators.skew import lookup_join
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.transactions import SILVER_COLUMNS, read_priced_sales
from mansard.sources.scratch import materialize


def find_iqr_outliers(sales: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return sales priced over ``iqr_multiplier`` IQRs outside their district-year's quartiles."""
    keys = ["arrondissement", "annee_mutation"]
    sales = materialize(sales.select(*SILVER_COLUMNS).dropna(subset=keys))
    q1, q3 = F.col("q1"), F.col("q3")
    quartiles = group_quantiles(
        sales, keys, "prix_m2", {"q1": 0.25, "q3": 0.75}, store=False
    )
    fences = quartiles.select(
        *keys,
        (q1 - (q3 - q1) * iqr_multiplier).alias("low_fence"),
        (q3 + (q3 - q1) * iqr_multiplier).alias("high_fence"),
    )
    price = F.col("prix_m2")
    side = F.when(price < F.col("low_fence"), "low").when(
        price > F.col("high_fence"), "high"
    )
    return (
        lookup_join(sales, fences, keys).withColumn("side", side).dropna(subset="side")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in price per m² that remain in silver after cleaning."""
    return find_iqr_outliers(read_priced_sales(spark, data_dir))


def clipped_commune_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commune's typical price by sigma clipping until no outliers remain.

    Clipping uses log prices, so half and double the typical price are equally far from the mean.
    """
    sales = read_home_sales(spark, data_dir).withColumn("log_price", F.log("prix_m2"))
    return sigma_clip(sales, ["code_commune"], "log_price").select(
        "code_commune",
        F.col("n_values").alias("n_sales"),
        "n_kept",
        F.col("n_cuts").alias("n_rounds"),
        F.exp("mean").alias("typical_prix_m2"),
    )
