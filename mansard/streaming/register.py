"""Streaming jobs over the property register.

Rows may arrive years after their deed date and must still be counted, so no stream has a watermark.
State grows with the number of distinct Paris sales or aggregation groups, never with duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mansard.functions import cells
from mansard.functions.dates import to_utc_date
from mansard.plans.silver.transactions import (
    CLEANED,
    SILVER_COLUMNS,
    deduplicate_sales,
    district_status,
    priced_sales,
)
from mansard.schemas import SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.streaming.feeds import (
    run_available_now,
    upsert_available,
    replay_as_stream,
)

LATE_AFTER_DAYS = 180


def deduplicate_sales_stream(register: DataFrame) -> DataFrame:
    """Deduplicate eligible sales, flagging invalid districts in ``verdict`` instead of failing."""
    return deduplicate_sales(register).withColumn("verdict", district_status())


def build_silver_writer(sales: DataFrame, job_dir: str) -> DataStreamWriter:
    """Build a writer that appends to ``job_dir/sales`` exactly once, partitioned by ``verdict``."""
    return (
        sales.writeStream.format("parquet")
        .partitionBy("verdict")
        .options(path=f"{job_dir}/sales", checkpointLocation=f"{job_dir}/checkpoint")
    )


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming register rows, dropping duplicates no matter how late they arrive."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/clean_transactions"
    sales = deduplicate_sales_stream(
        replay_as_stream(spark, inputs.register, data_dir, SALE_COLUMNS, job_dir)
    )
    run_available_now(build_silver_writer(sales, job_dir))
    output_df = spark.read.schema(sales.schema).parquet(f"{job_dir}/sales")
    return output_df.filter(F.col("verdict") == CLEANED).select(*SILVER_COLUMNS)


def compute_monthly_prices(register: DataFrame) -> DataFrame:
    """Compute the sale count and mean, min and max price per m² by district and sale month."""
    return (
        priced_sales(register)
        .dropna(subset="date_mutation")
        .groupBy(
            "arrondissement", F.trunc("date_mutation", "month").alias("sale_month")
        )
        .agg(
            F.count("*").alias("n_sales"),
            F.avg("prix_m2").alias("mean_prix_m2"),
            F.min("prix_m2").alias("min_prix_m2"),
            F.max("prix_m2").alias("max_prix_m2"),
        )
    )


def stream_district_month_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly price statistics per district, handling late and duplicate rows."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/district_month_prices"
    register = replay_as_stream(spark, inputs.register, data_dir, SALE_COLUMNS, job_dir)
    return upsert_available(
        compute_monthly_prices(register), ["arrondissement", "sale_month"], job_dir
    )


def compute_weekly_lateness(register: DataFrame) -> DataFrame:
    """Aggregate the lag from deed date to arrival by department and UTC arrival week."""
    arrival_date = to_utc_date("received_at")
    return (
        register.select(
            cells.text("code_departement").alias("code_departement"),
            F.trunc(arrival_date, "week").alias("week_start"),
            F.datediff(arrival_date, cells.date("date_mutation")).alias("lag_days"),
        )
        .groupBy("code_departement", "week_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("lag_days")).alias("n_undated"),
            F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).alias("n_late"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def stream_late_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the weekly arrival lag of register rows per department."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/late_rows"
    columns = ["code_departement", "date_mutation", "received_at"]
    register = replay_as_stream(spark, inputs.register, data_dir, columns, job_dir)
    return upsert_available(
        compute_weekly_lateness(register), ["code_departement", "week_start"], job_dir
    )
