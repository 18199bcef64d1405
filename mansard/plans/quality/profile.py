"""Column profiles of raw tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import null_to_zero, total
from mansard.schemas import REGISTER_COLUMNS
from mansard.sources import inputs
from mansard.sources.literals import create_small_dataframe


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing and parseable counts, cardinality, max length and mode per text column.

    Value frequencies are aggregated first, so each distinct value is shuffled and parsed once.
    """
    grouped = raw.unpivot([], list(columns), "column_name", "cell").groupBy(
        "column_name", "cell"
    )
    frequencies = grouped.count().withColumn("cell", cells.text("cell"))
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = create_small_dataframe(
        raw.sparkSession,
        [(name, None, 0) for name in columns],
        "column_name string, cell string, count long",
    )

    def count_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    has_value = F.col("cell").isNotNull()
    mode = F.min(
        F.when(has_value, F.struct((-F.col("count")).alias("minus_count"), "cell"))
    )
    return (
        frequencies.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            count_where(~has_value).alias("n_missing"),
            count_where(has_value).alias("n_values"),
            count_where(cells.number("cell").isNotNull()).alias("n_numbers"),
            count_where(cells.date("cell").isNotNull()).alias("n_dates"),
            F.count("cell").alias("n_distinct"),
            F.max(F.length("cell")).cast("long").alias("max_length"),
            mode["cell"].alias("top_value"),
            null_to_zero(-mode["minus_count"]).alias("top_count"),
        )
    )


def transactions_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the raw register."""
    return profile_columns(inputs.register(spark, data_dir), REGISTER_COLUMNS)
