"""Individual cleaning steps, each run in isolation on the full input.

Use these to debug unexpected values in silver by inspecting how a single step transforms the raw
rows. They reuse the same expressions as the cleaning pipeline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells, numbers
from mansard.plans.silver.housing import (
    DWELLINGS_COLUMN,
    dwelling_count,
    has_valid_district,
)
from mansard.plans.silver.run import SilverLayer
from mansard.plans.silver.transactions import (
    SILVER_COLUMNS,
    deduplicate_sales,
    district_error,
    filter_valid_rows,
    parse_sale_columns,
    filter_in_scope,
    build_silver_sales,
    with_derived_columns,
)
from mansard.schemas import HOUSING_TOTAL
from mansard.sources import inputs
from mansard.sources.datasets import TRANSACTIONS
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import publish


def _identifier(name: str) -> Column:
    return cells.text(name).alias(name)


def _profile_parsed_values(
    register: DataFrame, column: str, **parsed_cols: Column
) -> DataFrame:
    """Return each distinct raw value of ``column`` with its row count and parsed values."""
    return (
        register.groupBy(column)
        .agg(F.count("*").alias("n_rows"))
        .withColumns(parsed_cols)
    )


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw deed date with its parsed value, which is null if invalid."""
    deed_date = cells.date("date_mutation")
    return _profile_parsed_values(
        inputs.register(spark, data_dir), "date_mutation", deed_date=deed_date
    )


def year_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year extracted from each distinct raw deed date."""
    year = F.year(cells.date("date_mutation")).cast("long")
    return _profile_parsed_values(
        inputs.register(spark, data_dir), "date_mutation", annee_mutation=year
    )


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw price with its parsed value, which is null if not numeric."""
    price = cells.number("valeur_fonciere")
    return _profile_parsed_values(
        inputs.register(spark, data_dir), "valeur_fonciere", price=price
    )


def commune_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two characters of each commune code, from which the district is parsed."""
    suffix = cells.district_suffix("code_commune")
    return _profile_parsed_values(
        inputs.register(spark, data_dir), "code_commune", suffix=suffix
    )


def kept_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district of each row that passes the filters, or the error it would raise."""
    rows = with_derived_columns(
        filter_valid_rows(inputs.register(spark, data_dir), keep=["id_mutation"])
    )
    error = F.when(F.col("arrondissement").isNull(), district_error()).alias("error")
    return rows.select(
        _identifier("id_mutation"), "code_commune", "arrondissement", error
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide price by area on every register row: infinite for zero area, null if undefined."""
    price = F.col("valeur_fonciere")
    area = F.col("surface_reelle_bati")
    rows = inputs.register(spark, data_dir).withColumns(
        {
            name: cells.number(name)
            for name in ("valeur_fonciere", "surface_reelle_bati")
        }
    )
    prix_m2 = numbers.safe_divide(price, area).alias("prix_m2")
    return rows.select(_identifier("id_mutation"), price, area, prix_m2)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full register on the nine typed sale columns."""
    return parse_sale_columns(inputs.register(spark, data_dir)).distinct()


def single_lot_paris_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the register to single-lot sales in Paris."""
    return filter_in_scope(inputs.register(spark, data_dir))


def measured_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-lot Paris rows that have both a price and an area."""
    return filter_valid_rows(inputs.register(spark, data_dir))


def derived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, district and price per square metre to every register row, before any filter."""
    return with_derived_columns(parse_sale_columns(inputs.register(spark, data_dir)))


def published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five published columns of the silver sales, without writing them."""
    return build_silver_sales(inputs.register(spark, data_dir)).select(*SILVER_COLUMNS)


def written_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the published columns of the silver sales as CSV, and read them back.

    Sales with an unparseable district are quarantined in the ``reports/unexported_sales`` table.
    """
    out_dir = get_output_dir(spark, out_dir)
    has_invalid_district = F.col("arrondissement").isNull()
    sales = materialize(deduplicate_sales(inputs.register(spark, data_dir)))
    publish(sales.filter(has_invalid_district), f"{out_dir}/reports/unexported_sales")
    export_layer = SilverLayer(spark, f"{out_dir}/exports")
    valid_sales = sales.filter(~has_invalid_district).select(*SILVER_COLUMNS)
    return export_layer.rows_of(export_layer.store(TRANSACTIONS, valid_sales))


def valid_district_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the housing rows with a district between 1 and 20, including duplicates."""
    district = cells.number("arrondissement").alias("arrondissement")
    valid_rows = inputs.housing(spark, data_dir).filter(has_valid_district())
    return valid_rows.select(_identifier("identifiant"), district, dwelling_count())


def renamed_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw housing rows with the dwelling total renamed to its silver column name."""
    return inputs.housing(spark, data_dir).withColumnRenamed(
        HOUSING_TOTAL, DWELLINGS_COLUMN
    )


def expected_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether both silver tables would be non-empty, without deduplicating or writing.

    A retained sale with an unparseable district aborts the run, so neither table would get rows.
    """
    would_abort = cells.district("code_commune").isNull().alias("aborts")
    sales = filter_valid_rows(inputs.register(spark, data_dir)).select(
        F.lit(True).alias("is_sale"), would_abort
    )
    housing_records = inputs.housing(spark, data_dir).filter(has_valid_district())
    return (
        sales.union(housing_records.selectExpr("false AS is_sale", "false AS aborts"))
        .agg(
            (F.count_if("is_sale") > 0).alias("has_transactions"),
            (F.count_if(~F.col("is_sale")) > 0).alias("has_social_housing"),
            (F.count_if("aborts") > 0).alias("would_abort"),
        )
        .withColumn(
            "ready",
            F.expr("has_transactions AND has_social_housing AND NOT would_abort"),
        )
    )
