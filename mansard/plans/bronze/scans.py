"""Read strategies for bronze files, each exposed as a job that returns the uncleaned rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.column_types import nullify_missing, read_inferred
from mansard.plans.bronze.extracts import extract_to_bronze
from mansard.plans.bronze.ingest import get_bronze_dir, land_sources
from mansard.plans.silver.transactions import parse_sale_columns
from mansard.schemas import HOUSING_LABELS, SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.bronze_files import load_dataset, load_or_empty
from mansard.sources.datasets import SOCIAL_HOUSING, TRANSACTIONS, Dataset


def _load_register(
    spark: SparkSession, data_dir: str, labels: tuple[str, ...] | None
) -> DataFrame:
    bronze_dir = extract_to_bronze(spark, register=inputs.register(spark, data_dir))
    return load_dataset(spark, bronze_dir, TRANSACTIONS, labels)


def scan_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the gzipped register files as strings, with missing values as null."""
    return nullify_missing(_load_register(spark, data_dir, labels=None))


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the nine sale columns of the register files, by name and as strings."""
    return nullify_missing(_load_register(spark, data_dir, SALE_COLUMNS))


def scan_pinned_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale columns with explicit types, so that codes such as ``01`` remain strings."""
    return parse_sale_columns(_load_register(spark, data_dir, SALE_COLUMNS))


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the semicolon-delimited housing files, inferring the schema."""
    bronze_dir = extract_to_bronze(spark, housing=inputs.housing(spark, data_dir))
    typed_df = read_inferred(load_dataset(spark, bronze_dir, SOCIAL_HOUSING))
    return typed_df.withColumnsRenamed(
        {label: name for name, label in HOUSING_LABELS.items()}
    )


def scan_or_empty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each downloaded dataset and report its status and row count.

    One invalid file yields zero rows for its whole dataset, but does not fail the job.
    """
    bronze_dir = get_bronze_dir(spark, out_dir)
    land_sources(spark, data_dir, bronze_dir)

    def get_load_status(dataset: Dataset, labels: tuple[str, ...]) -> DataFrame:
        df, error = load_or_empty(spark, bronze_dir, dataset, labels)
        return df.agg(
            F.lit(dataset.name).alias("dataset"),
            F.lit("load_failed" if error else "loaded").alias("status"),
            F.count("*").alias("n_rows"),
        )

    labels_by_dataset = {
        TRANSACTIONS: SALE_COLUMNS,
        SOCIAL_HOUSING: tuple(HOUSING_LABELS.values()),
    }
    return reduce(
        DataFrame.unionByName,
        [get_load_status(*item) for item in labels_by_dataset.items()],
    )
