"""Rebuild the silver layer and audit the row counts of each source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.numbers import null_to_zero
from mansard.operators.column_types import distinct_by_value
from mansard.plans.bronze.ingest import get_bronze_dir, land_sources
from mansard.plans.silver.housing import has_valid_district
from mansard.plans.silver.run import (
    Outcome,
    SilverLayer,
    by_table_names,
    pooled_housing,
    silver_folder,
)
from mansard.plans.silver.transactions import has_price_and_area, parse_sale_columns
from mansard.schemas import SALE_COLUMNS
from mansard.sources.bronze_files import read_by_label
from mansard.sources.catalogue import LOADED, inspect_files
from mansard.sources.datasets import TRANSACTIONS
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import publish

STAGES = ("n_loaded", "n_duplicates", "n_filtered", "n_final")

# Housing files can have arbitrary headers, so use a column name that is unlikely to collide.
_FILENAME_COLUMN = "_bronze_filename"


def rebuild_with_audit(
    silver: SilverLayer, files: DataFrame, bronze_dir: str
) -> tuple[list[Outcome], DataFrame]:
    """Rebuild both silver tables from the loadable ``files``, and count each file's rows by stage.

    Each distinct row is attributed to the first file containing it, in filename order; all other
    copies count as ``n_duplicates``. ``n_filtered`` counts the attributed sales in scope, and
    ``n_final`` the attributed rows written to silver. Unlike a regular cleaning run, the audit
    shuffles the rows of all departments. Silver reuses those deduplicated rows to avoid rereading
    the files.
    """
    catalogue = inspect_files(files, bronze_dir, count_rows=True)
    register = read_by_label(
        catalogue, bronze_dir, TRANSACTIONS, SALE_COLUMNS, _FILENAME_COLUMN
    )
    sales = materialize(_deduplicate_register(register))
    housing = pooled_housing(catalogue, bronze_dir, _FILENAME_COLUMN)
    outcomes = silver.write_both(sales, housing.drop(_FILENAME_COLUMN))

    file_counts = _count_sales_by_file(sales, silver).unionByName(
        _count_records_by_file(housing, silver), allowMissingColumns=True
    )
    is_loaded = F.col("status") == LOADED
    n_loaded = F.when(is_loaded, F.col("n_rows")).otherwise(0)
    return outcomes, catalogue.join(file_counts, "filename", "left").select(
        "filename",
        "dataset",
        is_loaded.alias("loaded"),
        n_loaded.alias("n_loaded"),
        (n_loaded - null_to_zero("n_credited")).alias("n_duplicates"),
        F.when(TRANSACTIONS.owns_file(), null_to_zero("n_filtered")).alias(
            "n_filtered"
        ),
        null_to_zero("n_final").alias("n_final"),
    )


def compute_stage_totals(file_counts: DataFrame) -> DataFrame:
    """Sum the per-file counts of each stage by dataset."""
    return file_counts.groupBy("dataset").agg(
        *[F.sum(stage).alias(stage) for stage in STAGES]
    )


def _deduplicate_register(register: DataFrame) -> DataFrame:
    """Parse and deduplicate rows from all departments, keeping each row's minimum ``filename``."""
    parsed = parse_sale_columns(register, keep=[_FILENAME_COLUMN])
    return parsed.groupBy(*SALE_COLUMNS).agg(F.min(_FILENAME_COLUMN).alias("filename"))


def _count_sales_by_file(sales: DataFrame, silver: SilverLayer) -> DataFrame:
    return sales.groupBy("filename").agg(
        F.count("*").alias("n_credited"),
        F.count_if(silver.scope.covers()).alias("n_filtered"),
        F.count_if(silver.scope.covers() & has_price_and_area()).alias("n_final"),
    )


def _count_records_by_file(housing: DataFrame, silver: SilverLayer) -> DataFrame:
    return (
        distinct_by_value(by_table_names(housing), least_of=[_FILENAME_COLUMN])
        .groupBy(F.col(_FILENAME_COLUMN).alias("filename"))
        .agg(
            F.count("*").alias("n_credited"),
            F.count_if(has_valid_district(silver.districts)).alias("n_final"),
        )
    )


def silver_run_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build silver from the downloaded files, and return each file's row counts by stage.

    The counts are written to ``reports/file_counts``, and their totals to ``reports/stage_totals``.
    """
    out_dir = get_output_dir(spark, out_dir)
    bronze_dir = get_bronze_dir(spark, out_dir)
    silver = SilverLayer(spark, silver_folder(spark, out_dir))
    _, counts = rebuild_with_audit(
        silver, land_sources(spark, data_dir, bronze_dir), bronze_dir
    )
    counts = publish(counts, f"{out_dir}/reports/file_counts")
    publish(compute_stage_totals(counts), f"{out_dir}/reports/stage_totals")
    return counts
