"""Reports on downloaded files: load status, rows, inferred types and header drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.operators.column_types import inferred_type
from mansard.operators.ordering import top_per_group
from mansard.plans.bronze.ingest import get_bronze_dir, land_sources
from mansard.plans.silver.transactions import parse_sale_columns
from mansard.schemas import SALE_COLUMNS
from mansard.sources.bronze_files import read_by_label, read_cells
from mansard.sources.catalogue import (
    LOADED,
    get_invalid_files,
    inspect_files,
    get_valid_files,
)
from mansard.sources.datasets import SOCIAL_HOUSING, TRANSACTIONS
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import publish


def bronze_load_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the load status of every downloaded CSV file, and its row count if it loads."""
    bronze_dir = get_bronze_dir(spark, out_dir)
    files = land_sources(spark, data_dir, bronze_dir)
    n_rows = F.when(F.col("status") == LOADED, F.col("n_rows")).otherwise(0)
    return inspect_files(files, bronze_dir, count_rows=True).select(
        "filename", "dataset", "status", n_rows.alias("n_rows")
    )


def scan_transaction_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all valid register files into one typed table, regardless of their column order.

    No rows are filtered out. Skipped files are listed in the ``faulty_files`` table.
    """
    out_dir = get_output_dir(spark, out_dir)
    bronze_dir = get_bronze_dir(spark, out_dir)
    catalogue = inspect_files(
        land_sources(spark, data_dir, bronze_dir), bronze_dir, [TRANSACTIONS]
    )
    publish(get_invalid_files(catalogue), f"{out_dir}/reports/faulty_files")
    raw_df = read_by_label(
        catalogue, bronze_dir, TRANSACTIONS, SALE_COLUMNS, filename="filename"
    )
    return (
        parse_sale_columns(raw_df, keep=["filename"])
        .withColumn("date_mutation", cells.date("date_mutation"))
        .select("filename", *SALE_COLUMNS)
    )


def housing_file_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the type and count the missing values of each column in every valid housing file."""
    bronze_dir = get_bronze_dir(spark, out_dir)
    files = land_sources(spark, data_dir, bronze_dir)
    catalogue = inspect_files(files, bronze_dir, [SOCIAL_HOUSING], count_rows=True)

    column_positions = F.transform("header", lambda _, index: index + 1)
    column_stats = (
        read_cells(catalogue, bronze_dir, SOCIAL_HOUSING, column_positions)
        .select("filename", F.posexplode("cells").alias("index", "cell"))
        .withColumn("cell", cells.text("cell"))
        .groupBy("filename", "index")
        .agg(
            inferred_type("cell").alias("inferred_type"),
            F.count("cell").alias("n_values"),
        )
    )
    header_columns = get_valid_files(catalogue, SOCIAL_HOUSING).select(
        "filename", "n_rows", F.posexplode("header").alias("index", "column_name")
    )
    return (
        header_columns.join(column_stats, ["filename", "index"], "left")
        .fillna({"n_values": 0})
        .select(
            "filename",
            (F.col("index") + 1).alias("column_position"),
            "column_name",
            "inferred_type",
            "n_values",
            (F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        )
    )


def detect_header_drift(catalogue: DataFrame) -> DataFrame:
    """Return files that deviate from their dataset's most common header, with the differences."""
    headers = catalogue.filter(F.array_size("header") > 0).select(
        "filename", "dataset", "header", F.array_join("header", "|").alias("line")
    )
    header_counts = headers.groupBy("dataset", "line").agg(
        F.count("*").alias("n_files"), F.min("header").alias("usual")
    )
    baseline_headers = top_per_group(
        header_counts, ["dataset"], [F.desc("n_files"), "line"], k=1, rank="rank"
    ).selectExpr("dataset", "usual", "line AS usual_line")

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), "|")

    def intersect_in_order(left: str, right: str) -> Column:
        return F.filter(
            F.array_distinct(left), lambda label: F.array_contains(right, label)
        )

    is_reordered = intersect_in_order("header", "usual") != intersect_in_order(
        "usual", "header"
    )
    return (
        headers.join(F.broadcast(baseline_headers), "dataset")
        .filter(F.col("line") != F.col("usual_line"))
        .select(
            "filename",
            "dataset",
            format_difference("header", "usual").alias("added_columns"),
            format_difference("usual", "header").alias("lost_columns"),
            is_reordered.alias("reordered"),
        )
    )


def bronze_header_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find downloaded files with added, removed or reordered columns."""
    bronze_dir = get_bronze_dir(spark, out_dir)
    return detect_header_drift(
        inspect_files(land_sources(spark, data_dir, bronze_dir), bronze_dir)
    )
