"""Loading housing stock census data from downloaded archives or the census table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.plans.bronze.ingest import get_bronze_dir, land_sources
from mansard.sources import inputs
from mansard.sources.bronze_files import read_by_label
from mansard.sources.catalogue import get_invalid_files, inspect_archives
from mansard.sources.datasets import CENSUS
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import publish

STOCK_COUNTS = (
    "logements",
    "residences_principales",
    "residences_secondaires",
    "logements_vacants",
)


def read_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed census table, one row per commune. Counts are estimates, hence doubles."""
    count_cols = (*STOCK_COUNTS, "appartements", "locataires_sociaux")
    return (
        inputs.census(spark, data_dir)
        .filter(cells.text("code_commune").isNotNull())
        .select(
            "code_commune",
            *[
                cells.text(name).alias(name)
                for name in ("code_departement", "code_region")
            ],
            *[cells.number(name).alias(name) for name in count_cols],
        )
    )


def read_housing_stock(catalogue: DataFrame, bronze_dir: str) -> DataFrame:
    """Read the distinct stock counts per commune, with the number of archives reporting each."""
    raw_census = read_by_label(
        catalogue,
        bronze_dir,
        CENSUS,
        ["code_commune", *STOCK_COUNTS],
        filename="filename",
    )
    return (
        raw_census.filter(cells.text("code_commune").isNotNull())
        .groupBy(
            "code_commune", *[cells.number(name).alias(name) for name in STOCK_COUNTS]
        )
        .agg(F.count_distinct("filename").alias("n_files"))
    )


def census_unpack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV members of the downloaded census archives into one silver table.

    Corrupt archives and members that are not UTF-8 are listed in the ``faulty_archives`` table.
    """
    out_dir = get_output_dir(spark, out_dir)
    bronze_dir = get_bronze_dir(spark, out_dir)
    catalogue = inspect_archives(
        land_sources(spark, data_dir, bronze_dir), bronze_dir, CENSUS
    )
    publish(get_invalid_files(catalogue), f"{out_dir}/reports/faulty_archives")
    return publish(
        read_housing_stock(catalogue, bronze_dir), f"{out_dir}/silver/census"
    )
