"""Financed social housing by district, and how it relates to prices and to the housing stock.

As in silver, each distinct version of a programme counts as a record.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.functions.cells import normalize_text, is_safe_integer
from mansard.functions.numbers import null_to_zero, positive_or_null, total
from mansard.operators.ordering import cumulative_frame, top_per_group
from mansard.plans.market.districts import compute_yearly_medians
from mansard.plans.market.medians import compute_median_prices
from mansard.plans.silver.census import read_communes
from mansard.plans.silver.housing import DWELLINGS_COLUMN, read_housing_records
from mansard.plans.silver.transactions import read_priced_sales
from mansard.schemas import PARIS_DISTRICTS
from mansard.sources.scratch import materialize, get_write_metrics, get_output_dir
from mansard.sources.tables import publish

logger = logging.getLogger(__name__)

PLAUSIBLE_YEARS = (1900, 2100)


def _filter_integer_districts(records: DataFrame) -> DataFrame:
    district = F.col("arrondissement")
    return records.filter(is_safe_integer(district)).withColumn(
        "arrondissement", district.try_cast("long")
    )


def _explode_districts() -> Column:
    return F.explode(
        F.sequence(*[F.lit(bound).cast("long") for bound in PARIS_DISTRICTS])
    )


def compute_district_totals(records: DataFrame) -> DataFrame:
    """Aggregate records and dwellings per district, with funding scheme totals and city share."""
    totals = materialize(
        records.groupBy("arrondissement").agg(
            F.count("*").alias("n_records"),
            total(DWELLINGS_COLUMN).alias("n_dwellings"),
            total("nb_plai").alias("n_plai"),
            total("nb_plus").alias("n_plus"),
            total("nb_pls").alias("n_pls"),
        )
    )
    city_total = totals.agg(F.sum("n_dwellings")).scalar()
    return totals.withColumn("city_share", F.try_divide("n_dwellings", city_total))


def district_social_housing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish financed social housing totals for each district."""
    path = f"{get_output_dir(spark, out_dir)}/gold/district_social_housing"
    return publish(compute_district_totals(read_housing_records(spark, data_dir)), path)


def build_yearly_series(records: DataFrame) -> DataFrame:
    """Sum financed dwellings per district and year, with zero-filled gaps and a running total."""
    year_col = "annee_financement"
    financed = materialize(
        _filter_integer_districts(records)
        .filter(F.col(year_col).between(*PLAUSIBLE_YEARS))
        .groupBy("arrondissement", year_col)
        .agg(
            F.count("*").alias("n_records"),
            total(DWELLINGS_COLUMN).alias("n_dwellings"),
        )
    )
    calendar = (
        financed.agg(F.sequence(F.min(year_col), F.max(year_col)).alias("years"))
        .select(F.explode("years").alias(year_col))
        .select(_explode_districts().alias("arrondissement"), year_col)
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("arrondissement").orderBy(year_col)
    )
    return (
        calendar.join(financed, ["arrondissement", year_col], "left")
        .fillna(0)
        .withColumn(
            "cumulative_dwellings", F.sum("n_dwellings").over(cumulative_window)
        )
    )


def social_housing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled yearly series of financed dwellings for each district."""
    return build_yearly_series(read_housing_records(spark, data_dir))


def get_top_landlords(records: DataFrame, k: int = 3) -> DataFrame:
    """Return each district's top ``k`` landlords by dwellings, ignoring name case and spacing."""
    landlord_totals = materialize(
        _filter_integer_districts(records)
        .filter(F.col(DWELLINGS_COLUMN) > 0)
        .groupBy("arrondissement", normalize_text(F.col("bailleur")).alias("landlord"))
        .agg(F.sum(DWELLINGS_COLUMN).alias("n_dwellings"))
        .dropna(subset="landlord")
    )
    district_totals = landlord_totals.groupBy("arrondissement").agg(
        F.sum("n_dwellings").alias("in_district")
    )
    order = [F.desc("n_dwellings"), "landlord"]
    return (
        top_per_group(
            landlord_totals, ["arrondissement"], order, k, rank="landlord_rank"
        )
        .join(district_totals, "arrondissement")
        .select(
            "arrondissement",
            "landlord_rank",
            "landlord",
            "n_dwellings",
            (F.col("n_dwellings") / F.col("in_district")).alias("district_share"),
        )
    )


def district_top_landlords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest social landlords in each district."""
    return get_top_landlords(read_housing_records(spark, data_dir))


def build_district_overview(
    sales: DataFrame, records: DataFrame, communes: DataFrame
) -> DataFrame:
    """Build one row per district with sales, financed dwellings and census primary residences."""
    prices = materialize(compute_median_prices(sales, ["arrondissement"]))
    financed = materialize(
        records.groupBy("arrondissement").agg(
            F.sum(DWELLINGS_COLUMN).alias("social_dwellings")
        )
    )
    for name, summary in {"priced sales": prices, "housing records": financed}.items():
        if not get_write_metrics(summary).n_rows:
            logger.warning("The district overview is built without any %s", name)

    social_dwellings = null_to_zero("social_dwellings")
    main_homes = F.col("residences_principales")
    return (
        sales.sparkSession.range(
            PARIS_DISTRICTS[0], PARIS_DISTRICTS[1] + 1, numPartitions=1
        )
        .selectExpr(
            "id AS arrondissement", "format_string('751%02d', id) AS code_commune"
        )
        .join(prices, "arrondissement", "left")
        .join(_filter_integer_districts(financed), "arrondissement", "left")
        .join(communes, "code_commune", "left")
        .select(
            "arrondissement",
            null_to_zero("n_sales").alias("n_sales"),
            "median_prix_m2",
            social_dwellings.alias("social_dwellings"),
            main_homes.alias("main_homes"),
            (social_dwellings * 1000.0 / positive_or_null(main_homes)).alias(
                "social_per_1000"
            ),
        )
    )


def district_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per district with market prices, social housing and housing stock."""
    overview = build_district_overview(
        read_priced_sales(spark, data_dir),
        read_housing_records(spark, data_dir),
        read_communes(spark, data_dir),
    )
    return publish(overview, f"{get_output_dir(spark, out_dir)}/gold/district_overview")


def compare_price_to_social_stock(sales: DataFrame, records: DataFrame) -> DataFrame:
    """Correlate and regress district median prices on cumulative financed dwellings, per year."""
    financed = (
        _filter_integer_districts(records)
        .groupBy("arrondissement", F.col("annee_financement").alias("annee_mutation"))
        .agg(F.sum(DWELLINGS_COLUMN).alias("financed"))
        .dropna(subset="annee_mutation")
    )
    cumulative_window = Window.partitionBy("arrondissement").orderBy("annee_mutation")
    stock_col, price_col = "stock", "median_prix_m2"
    both_vary = (F.min(stock_col) < F.max(stock_col)) & (
        F.min(price_col) < F.max(price_col)
    )
    covariance = F.when(both_vary, F.covar_pop(stock_col, price_col))
    stddev_product = F.stddev_pop(stock_col) * F.stddev_pop(price_col)
    return (
        compute_yearly_medians(sales)
        .unionByName(financed, allowMissingColumns=True)
        .withColumn(stock_col, null_to_zero(F.sum("financed").over(cumulative_window)))
        .dropna(subset=price_col)
        .groupBy("annee_mutation")
        .agg(
            F.count("*").alias("n_districts"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            F.try_divide(covariance, F.var_pop(stock_col)).alias("slope"),
        )
    )


def price_social_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly correlation between district social housing stock and prices."""
    return compare_price_to_social_stock(
        read_priced_sales(spark, data_dir), read_housing_records(spark, data_dir)
    )
