"""National home sales reports by commune, street and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import normalize_text
from mansard.functions.dates import to_month_index, month_start
from mansard.functions.numbers import finite_or_null, null_to_zero, positive_or_null
from mansard.operators.ordering import with_rank, top_per_group
from mansard.operators.skew import lookup_join
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.census import read_communes
from mansard.plans.silver.deeds import read_home_sales
from mansard.sources.scratch import materialize


def compare_market_to_stock(sales: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute price, turnover and vacancy rate for every commune with sales or a census row."""
    n_sales = null_to_zero("n_sales")
    housing_stock = positive_or_null(F.col("logements"))
    return (
        compute_median_prices(sales, ["code_commune"])
        .join(communes.withColumn("in_census", F.lit(True)), "code_commune", "full")
        .select(
            "code_commune",
            F.col("in_census").isNotNull().alias("in_census"),
            n_sales.alias("n_sales"),
            "median_prix_m2",
            F.col("logements").alias("dwellings"),
            (n_sales * 1000.0 / housing_stock).alias("sales_per_1000"),
            (finite_or_null(F.col("logements_vacants")) / housing_stock).alias(
                "vacancy_rate"
            ),
        )
    )


def commune_market_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's home sales with its census housing stock."""
    return compare_market_to_stock(
        read_home_sales(spark, data_dir), read_communes(spark, data_dir)
    )


def compute_volume_rollup(sales: DataFrame, communes: DataFrame) -> DataFrame:
    """Roll up yearly sale count, value and pooled price per m² by department, region and country."""
    commune_totals = sales.groupBy(
        F.year("sale_date").alias("sale_year"), "code_departement", "code_commune"
    ).agg(
        F.count("*").alias("n"),
        F.sum("price").alias("price"),
        F.sum("area").alias("area"),
    )
    keys = ["sale_year", "code_region", "code_departement"]
    geo_level = (
        F.when(F.grouping("code_region") == 1, "country")
        .when(F.grouping("code_departement") == 1, "region")
        .otherwise("department")
    )
    return (
        commune_totals.join(
            communes.select("code_commune", "code_region"), "code_commune", "left"
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            geo_level.alias("geo_level"),
            F.sum("n").alias("n_sales"),
            F.sum("price").alias("total_price"),
            (F.sum("price") / F.sum("area")).alias("pooled_prix_m2"),
        )
        .select(
            "sale_year",
            "geo_level",
            *keys[1:],
            "n_sales",
            "total_price",
            "pooled_prix_m2",
        )
    )


def market_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the yearly count and value of home sales by department, region and country."""
    return compute_volume_rollup(
        read_home_sales(spark, data_dir), read_communes(spark, data_dir)
    )


def compute_rolling_prices(sales: DataFrame) -> DataFrame:
    """Compute the trailing 12-month median for each month from a commune's first to last sale.

    The median cannot be derived from monthly medians, so each sale is exploded into the twelve
    windows that contain it.
    """
    keys = ["code_commune", "month"]
    sales = materialize(
        sales.select(
            "code_commune", to_month_index("sale_date").alias("month"), "prix_m2"
        )
    )
    windowed_sales = sales.withColumn(
        "month", F.explode(F.sequence("month", F.col("month") + 11))
    )
    calendar = (
        sales.groupBy("code_commune")
        .agg(F.sequence(F.min("month"), F.max("month")).alias("months"))
        .select("code_commune", F.explode("months").alias("month"))
    )
    return (
        calendar.join(sales.groupBy(*keys).count(), keys, "left")
        .join(compute_median_prices(windowed_sales, keys, store=False), keys, "left")
        .select(
            "code_commune",
            month_start(F.col("month")).alias("sale_month"),
            null_to_zero("count").alias("n_sales"),
            null_to_zero("n_sales").alias("n_sales_12m"),
            F.col("median_prix_m2").alias("median_12m"),
        )
    )


def commune_rolling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly series of trailing 12-month median prices for each commune."""
    return compute_rolling_prices(read_home_sales(spark, data_dir))


def rank_sales_in_commune(sales: DataFrame) -> DataFrame:
    """Compute each sale's price percentile in its commune and its ratio to the commune median."""
    keys = ["code_commune"]
    median_index = (F.col("group_rows") - 1) / 2
    sales = sales.select("id_mutation", "code_commune", "prix_m2")
    ranked = materialize(with_rank(sales, keys, "prix_m2"))
    low, high = (
        F.max(F.when(F.col("rows_before") <= rank, F.col("prix_m2")))
        for rank in (F.floor(median_index), F.ceil(median_index))
    )
    medians = ranked.groupBy(*keys).agg(
        (low + (high - low) / 2).alias("median_prix_m2")
    )
    percentile = null_to_zero(F.try_divide("rows_before", F.col("group_rows") - 1))
    return lookup_join(ranked, medians, keys).select(
        *sales.columns,
        F.col("group_rows").alias("n_peers"),
        percentile.alias("price_percentile"),
        (F.col("prix_m2") / F.col("median_prix_m2")).alias("median_ratio"),
    )


def sale_price_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price percentile of every home sale within its commune."""
    return rank_sales_in_commune(read_home_sales(spark, data_dir))


def get_top_streets_by_price(
    sales: DataFrame, k: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return each commune's top ``k`` streets by median price, with at least ``min_sales`` sales."""
    street_sales = sales.withColumn("street", normalize_text(F.col("adresse_nom_voie")))
    streets = compute_median_prices(
        street_sales.dropna(subset="street"), ["code_commune", "street"]
    )
    streets = streets.filter(F.col("n_sales") >= min_sales)
    order = [F.desc("median_prix_m2"), F.desc("n_sales"), "street"]
    return top_per_group(
        streets, ["code_commune"], order, k, rank="street_rank"
    ).select("code_commune", "street_rank", "street", "n_sales", "median_prix_m2")


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most expensive streets of every commune."""
    return get_top_streets_by_price(read_home_sales(spark, data_dir))
