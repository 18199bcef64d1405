"""Cleaning the social housing table: deduplication and district validation."""

from pyspark.sql import Column, DataFrame, SparkSession

from mansard.functions import cells
from mansard.operators.column_types import (
    nullify_missing,
    distinct_by_value,
    read_declared,
)
from mansard.schemas import HOUSING_TOTAL, PARIS_DISTRICTS
from mansard.sources import inputs
from mansard.sources.releases import CsvTable
from mansard.sources.scratch import get_output_dir

DWELLINGS_COLUMN = "nb_logmt_total_finance"
FUNDING_SCHEMES = ("nb_plai", "nb_plus", "nb_pls")


def has_valid_district(district_range: tuple[float, float] = PARIS_DISTRICTS) -> Column:
    """Check that ``arrondissement`` is a number in range; ``2.5`` passes, ``75011`` does not."""
    return cells.number("arrondissement").between(*district_range)


def dwelling_count() -> Column:
    """Parse the number of dwellings a programme finances. Zero and negative totals are accepted."""
    return cells.whole_number(HOUSING_TOTAL).alias(DWELLINGS_COLUMN)


def clean_housing(
    housing: DataFrame, district_range: tuple[float, float] = PARIS_DISTRICTS
) -> DataFrame:
    """Return the district and dwelling count of each distinct record with a valid district.

    Deduplication uses all columns of ``housing``, so the output may contain identical rows.
    """
    return (
        distinct_by_value(housing)
        .filter(has_valid_district(district_range))
        .select(
            cells.number("arrondissement").alias("arrondissement"), dwelling_count()
        )
    )


def build_housing_records(housing: DataFrame) -> DataFrame:
    """Return the records that :func:`clean_housing` keeps, with the typed columns reports need."""
    text_cols = ("identifiant", "adresse", "bailleur")
    numeric_parsers = dict.fromkeys(
        ["arrondissement", "longitude", "latitude"], cells.number
    )
    integer_cols = ["annee_financement", *FUNDING_SCHEMES, HOUSING_TOTAL]
    records = distinct_by_value(housing, spelled=text_cols).filter(has_valid_district())
    typed_records = read_declared(
        records,
        numeric_parsers | dict.fromkeys(integer_cols, cells.whole_number),
        keep=text_cols,
    )
    return typed_records.withColumnRenamed(HOUSING_TOTAL, DWELLINGS_COLUMN)


def read_housing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the housing records in ``data_dir``."""
    return build_housing_records(inputs.housing(spark, data_dir))


def housing_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all housing rows as comma-delimited CSV, preserving free text, and read them back."""
    export_table = CsvTable(
        spark, f"{get_output_dir(spark, out_dir)}/exports/social_housing"
    )
    export_table.replace(nullify_missing(inputs.housing(spark, data_dir)))
    return export_table.read()
