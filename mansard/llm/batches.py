"""Apply Arrow kernels to a column in small slices to keep task memory bounded."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.llm.kernels.slices import iter_slices

Kernel = Callable[[pa.Array], pa.Array]

# Spark holds several copies of a batch while sending it to a worker; kernels only need small ones.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 * 1024 * 1024


class _PickleByValue:
    """Serializes a broadcast value along with its code, so executors do not need to import it."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model. Each Python worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_kernel_udf(
    spark: SparkSession, kernel: Kernel, return_type: str
) -> Callable[..., Column]:
    """Wrap ``kernel`` as a UDF over one column, which may be a struct, for use in ``withColumn``.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)
    broadcast_kernel = broadcast_model(spark, kernel)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_kernel.value, iter_slices(batch))

    # Wrap the UDF in explode so Spark does not duplicate the call in every filter on its result.
    return lambda column: F.explode(F.array(F.arrow_udf(apply, return_type)(column)))


def text_of(column: str) -> Column:
    """Select a column by its literal name and cast it to string."""
    return F.col(quoted(column)).cast("string")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_col = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    field_names = df.select(struct).schema[0].dataType.names
    return with_derived_columns(
        df, struct, lambda value: {name: value[name] for name in field_names}
    )
