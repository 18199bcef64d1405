"""Cluster communes into housing market segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.numbers import finite_or_null, positive_or_null
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.census import read_communes
from mansard.plans.silver.deeds import read_home_sales
from mansard.sources.scratch import materialize, get_write_metrics

STOCK_SHARES = ("residences_secondaires", "logements_vacants", "appartements")
FEATURES = ("log_price", *STOCK_SHARES)

COMMUNES_PER_TASK = 20_000
MAX_ITERATIONS = 1000


def build_market_features(
    sales: DataFrame, communes: DataFrame, min_sales: int = 3
) -> DataFrame:
    """Compute each commune's log median price and shares of second homes, vacant homes and flats.

    Communes with fewer than ``min_sales`` sales or a null feature are dropped.
    """
    housing_stock = positive_or_null(F.col("logements"))
    return (
        compute_median_prices(sales, ["code_commune"])
        .filter(F.col("n_sales") >= min_sales)
        .join(communes, "code_commune")
        .select(
            "code_commune",
            "median_prix_m2",
            F.log("median_prix_m2").alias("log_price"),
            *[
                (finite_or_null(F.col(name)) / housing_stock).alias(name)
                for name in STOCK_SHARES
            ],
        )
        .dropna()
    )


def segment_markets(markets: DataFrame, k: int = 5, n_starts: int = 2) -> DataFrame:
    """Assign each commune a ``segment`` from 0 to ``k`` - 1, in ascending order of centroid price.

    Features are standardised. K-means is run to convergence with ``n_starts`` seeds, and the model
    with the lowest training cost is used.
    """
    markets = materialize(markets)
    n_communes = get_write_metrics(markets).n_rows
    if n_communes < 2:
        return markets.select(
            "code_commune", "median_prix_m2", F.lit(0).alias("segment")
        )

    stats = markets.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    standardised = [
        (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    # Fixed partitioning and row order make the initialisation, and so the segments, reproducible.
    points = (
        markets.repartition(n_communes // COMMUNES_PER_TASK + 1, "code_commune")
        .sortWithinPartitions("code_commune")
        .withColumn("features", array_to_vector(F.array(*standardised)))
    )
    models = [
        KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=0.0).fit(points)
        for seed in range(n_starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(points).select(
        "code_commune",
        "median_prix_m2",
        segment_ids[F.col("prediction")].alias("segment"),
    )


def commune_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five market segments by price, second homes, vacancy and flats."""
    sales = read_home_sales(spark, data_dir)
    communes = read_communes(spark, data_dir)
    return segment_markets(build_market_features(sales, communes))
