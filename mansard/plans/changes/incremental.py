"""Incremental batch loading of the silver sales table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.dates import to_utc_date
from mansard.operators.repeats import content_checksum
from mansard.plans.silver.transactions import (
    CLEANED,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    INVALID_DISTRICT,
    district_status,
    filter_valid_rows,
    with_derived_columns,
)
from mansard.schemas import SALE_COLUMNS
from mansard.sources import inputs
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import SplitTable

# Marks a batch loaded after one for a later year, which may give an existing sale an earlier year.
_OUT_OF_ORDER = "out of order"


class IncrementalSales:
    """A silver table that deduplicates sales across batches, including replays and late arrivals.

    Every row stores its nine-column deduplication key as ``identity``. A batch's sales, quarantined
    rows and completion marker are written in a single commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SplitTable(spark, path, district_status())

    def load(
        self,
        batch_df: DataFrame,
        year: int,
        batch_id: str | None = None,
        sources: Sequence[str] = (),
    ) -> None:
        """Append sales not yet loaded as of ``year``, unless ``batch_id`` is already committed."""
        sales = (
            filter_valid_rows(batch_df)
            .distinct()
            .withColumn("identity", F.struct(*SALE_COLUMNS))
        )
        new_df = with_derived_columns(sales).select(
            *SILVER_COLUMNS, F.lit(year).alias("batch_year"), "identity"
        )
        if self.table.exists():
            existing_df = self.table.read()
            is_later = F.col("batch_year") > year
            new_df = new_df.join(
                existing_df.filter(~is_later), "identity", "left_anti"
            ).select(*new_df.columns)
            if not existing_df.filter(is_later).isEmpty():
                sources = [*sources, _OUT_OF_ORDER]
        self.table.append(new_df, batch_id, sources)

    def load_by_year(self, register: DataFrame) -> None:
        """Load one batch per UTC arrival year, oldest first, skipping committed batches.

        If a year has received more rows since it was loaded, they are loaded as an extra batch.
        """
        received_at = F.col("received_at")
        yearly_checksums = register.groupBy(F.year(to_utc_date(received_at))).agg(
            content_checksum(["received_at"])
        )
        for year, checksum in sorted(yearly_checksums.collect()):
            if (source := f"{year} as {checksum}") not in self.table.sources():
                in_year = (received_at >= _year_start(year)) & (
                    received_at < _year_start(year + 1)
                )
                batch_id = source if self.table.finished(str(year)) else str(year)
                self.load(register.filter(in_year), year, batch_id, [source])

    def read(self) -> DataFrame:
        """Return the silver sales, each with the earliest batch year in which it appeared."""
        if not self.table.exists():
            return create_small_dataframe(
                self.table.spark, [], f"{SILVER_SCHEMA}, batch_year int"
            )
        return self._first_arrivals(CLEANED).drop("identity")

    def set_aside(self) -> DataFrame:
        """Return the quarantined sales, which passed the filters but have no valid district."""
        return self._first_arrivals(INVALID_DISTRICT).select("identity.*", "batch_year")

    def _first_arrivals(self, part: str) -> DataFrame:
        df = self.table.read_part(part)
        if _OUT_OF_ORDER not in self.table.sources():
            return df
        earliest_year = F.min("batch_year").alias("batch_year")
        return (
            df.groupBy(*SILVER_COLUMNS, "identity")
            .agg(earliest_year)
            .select(*df.columns)
        )


def _year_start(year: int) -> Column:
    return F.expr(f"make_timestamp({year}, 1, 1, 0, 0, 0, 'UTC')")


def silver_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the silver sales incrementally by arrival year, deduplicating across batches."""
    sales = IncrementalSales(
        spark, f"{get_output_dir(spark, out_dir)}/silver/incremental_sales"
    )
    sales.load_by_year(inputs.register(spark, data_dir))
    return sales.read()
