"""Row count reconciliation: how many raw rows are loaded, deduplicated, dropped and retained.

These counts run as separate jobs because they cover all departments and so shuffle the whole
register, which the cleaning pipeline avoids.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.dates import to_utc_date
from mansard.functions.numbers import is_not_true, total
from mansard.operators.column_types import distinct_by_value
from mansard.plans.silver.housing import has_valid_district
from mansard.plans.silver.transactions import (
    PARIS_SALES,
    SaleScope,
    has_price_and_area,
    parse_sale_columns,
)
from mansard.schemas import PARIS_DISTRICTS, SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.datasets import SOCIAL_HOUSING, TRANSACTIONS, Dataset


def _compute_funnel(
    deduplicated: DataFrame, dataset: Dataset, **stages: Column
) -> DataFrame:
    return deduplicated.agg(
        F.lit(dataset.name).alias("dataset"),
        total("copies").alias("loaded"),
        total(F.col("copies") - 1).alias("duplicates"),
        *[F.count_if(condition).alias(stage) for stage, condition in stages.items()],
    )


def compute_register_funnel(
    register: DataFrame, scope: SaleScope = PARIS_SALES
) -> DataFrame:
    """Return one row with the ``loaded``, ``duplicates``, ``filtered`` and ``final`` counts.

    ``filtered`` counts the distinct rows that are in scope.
    """
    deduplicated = (
        parse_sale_columns(register)
        .groupBy(*SALE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    in_scope = scope.covers()
    return _compute_funnel(
        deduplicated,
        TRANSACTIONS,
        filtered=in_scope,
        final=in_scope & has_price_and_area(),
    )


def compute_housing_funnel(
    housing: DataFrame, districts: tuple[float, float] = PARIS_DISTRICTS
) -> DataFrame:
    """Return one row with the ``loaded``, ``duplicates`` and ``final`` counts."""
    deduplicated = distinct_by_value(housing, copies="copies")
    return _compute_funnel(
        deduplicated, SOCIAL_HOUSING, final=has_valid_district(districts)
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each cleaning stage: one row per dataset, one column per stage."""
    return compute_register_funnel(inputs.register(spark, data_dir)).unionByName(
        compute_housing_funnel(inputs.housing(spark, data_dir)),
        allowMissingColumns=True,
    )


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each cleaning stage: one row per dataset and stage."""
    return (
        stage_counts(spark, data_dir)
        .unpivot("dataset", None, "stage", "n_rows")
        .dropna()
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication removes from each dataset."""
    return stage_counts(spark, data_dir).select("dataset", "duplicates")


def transaction_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row groups that deduplication merges; those with several deeds are false matches."""
    parsed = parse_sale_columns(
        inputs.register(spark, data_dir), keep=["id_mutation", "received_at"]
    )
    return (
        parsed.groupBy(*SALE_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(cells.text("id_mutation")).alias("n_deeds"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_rows") > 1)
    )


def cleaning_outcome(scope: SaleScope = PARIS_SALES) -> Column:
    """Return the drop reason for the first filter that a parsed row fails, or ``kept``."""
    return (
        F.when(is_not_true(scope.in_department()), "other_department")
        .when(is_not_true(scope.has_nature()), "not_a_sale")
        .when(is_not_true(scope.has_lots()), "not_one_lot")
        .when(F.col("valeur_fonciere").isNull(), "no_price")
        .when(F.col("surface_reelle_bati").isNull(), "no_area")
        .otherwise("kept")
    )


def delivery_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all register rows by month received and outcome (``kept`` or a drop reason).

    Among identical rows, all but the first received are duplicates. Monthly duplicates are computed
    as rows received minus first occurrences, to avoid shuffling all copies of a row to one task.
    """
    register = inputs.register(spark, data_dir).withColumn(
        "received_month", F.trunc(to_utc_date("received_at"), "month")
    )
    first_occurrence_counts = (
        parse_sale_columns(register, keep=["received_month"])
        .groupBy(*SALE_COLUMNS)
        .agg(F.min("received_month").alias("received_month"))
        .groupBy("received_month", cleaning_outcome().alias("outcome"))
        .count()
        .selectExpr("received_month", "stack(2, outcome, count, 'duplicate', -count)")
    )
    received_counts = register.groupBy(
        "received_month", F.lit("duplicate").alias("outcome")
    ).count()
    monthly_total = F.sum("n_rows").over(Window.partitionBy("received_month"))
    return (
        received_counts.union(first_occurrence_counts)
        .groupBy("received_month", "outcome")
        .agg(F.sum("count").alias("n_rows"))
        .filter(F.col("n_rows") > 0)
        .withColumn("month_share", F.col("n_rows") / monthly_total)
    )
