"""Nearest-neighbour searches that match home sales to social housing and comparable sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.geo import has_valid_coordinates, to_cartesian
from mansard.functions.numbers import null_to_zero
from mansard.operators.neighbours.search import AXES, NeighbourSearch
from mansard.operators.neighbours.time_windows import LookbackWindow
from mansard.operators.ordering import top_per_group
from mansard.operators.skew import lookup_join
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.housing import read_housing_records
from mansard.schemas import PARIS
from mansard.sources.scratch import materialize

MICROMETRE = 1e-6


def _select_with_position(df: DataFrame, *columns: Column | str) -> DataFrame:
    return (
        df.filter(has_valid_coordinates())
        .withColumns(to_cartesian())
        .select(*AXES, *columns)
    )


def find_nearest_programmes(
    sales: DataFrame, records: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find each geocoded sale's nearest programme within ``radius_m``, if any, and its distance.

    Ties are broken by the smallest identifier. Each distinct location is queried once.
    """
    sales = materialize(_select_with_position(sales, "id_mutation"))
    sites = (
        _select_with_position(records.dropna(subset="identifiant"), "identifiant")
        .groupBy(*AXES)
        .agg(F.min("identifiant").alias("identifiant"))
    )
    search = NeighbourSearch(k=1, radius_m=radius_m, tie_m=MICROMETRE)
    nearest = search.run(sales.select(*AXES), sites).select(
        *AXES,
        F.array_min("neighbours.identifiant").alias("identifiant"),
        F.array_min("neighbours.distance_m").alias("distance_m"),
    )
    return lookup_join(sales, nearest, AXES, "left").drop(*AXES)


def nearest_social_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest social housing programme to every geocoded Paris home sale."""
    sales = read_home_sales(spark, data_dir).filter(F.col("code_departement") == PARIS)
    return find_nearest_programmes(sales, read_housing_records(spark, data_dir))


def appraise(
    sales: DataFrame, k: int = 5, radius_m: float = 1000, lookback_days: int = 365
) -> DataFrame:
    """Value each geocoded sale at the median ``prix_m2`` of its ``k`` nearest earlier sales.

    Comparables must have the same commune and dwelling type. They are ranked by distance in whole
    metres, then most recent date, then smallest id. Sales on the same day or later are excluded.
    """
    market_keys = ["code_commune", "type_local"]
    query_keys = [*AXES, "day", *market_keys]
    day = F.unix_date("sale_date").alias("day")
    sales = materialize(
        _select_with_position(
            sales, *market_keys, day, "id_mutation", "prix_m2", "area"
        )
    )
    # Per location, day and market, only the first k sales can be selected and one query is enough.
    top_k = materialize(
        top_per_group(sales.drop("area"), query_keys, ["id_mutation"], k, rank="rank")
    )
    queries = top_k.filter("rank = 1").select(*query_keys)
    candidates = top_k.selectExpr(
        *market_keys, *AXES, "-day AS age", "id_mutation", "day", "prix_m2"
    )
    search = NeighbourSearch(
        k,
        radius_m,
        whole_metres=True,
        keys=market_keys,
        when=LookbackWindow(lookback_days),
    )
    valuations = (
        search.run(queries, candidates, stored=top_k)
        .withColumn("prices", F.sort_array("neighbours.prix_m2"))
        .selectExpr(
            *query_keys,
            "size(prices) AS n_comparables",
            "neighbours[0].id_mutation AS nearest_id",
            "prices[(size(prices) - 1) DIV 2] / 2 + prices[size(prices) DIV 2] / 2 AS median",
        )
    )
    return lookup_join(sales, valuations, query_keys, "left").select(
        "id_mutation",
        null_to_zero("n_comparables").alias("n_comparables"),
        "nearest_id",
        (F.col("median") * F.col("area")).alias("estimated_price"),
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each home sale's price from the nearest recent sales of the same dwelling type."""
    return appraise(read_home_sales(spark, data_dir))
