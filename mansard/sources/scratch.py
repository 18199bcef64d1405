"""Materialize intermediate results in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics. Each application uses its own subdirectory, deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from mansard.functions.cells import quoted
from mansard.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_WORD_BYTES = 8


@dataclass(frozen=True)
class WriteMetrics:
    """Metrics collected while writing an intermediate result."""

    n_rows: int
    n_bytes: int
    counts: dict[str, int]


_roots: WeakKeyDictionary[SparkContext, TemporaryFolder] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)
_metrics: WeakKeyDictionary[DataFrame, WriteMetrics] = WeakKeyDictionary()
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_current_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc not in _roots:
        root = TemporaryFolder(spark, get_checkpoint_dir(spark), "mansard")
        root.remove_on_exit()
        _roots.setdefault(sc, root)
    return _scope.get() or _roots[sc].uri


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope exits."""
    return f"{_get_current_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created within the block when it exits.

    Use this in long-running applications, around work whose output is persisted elsewhere.
    """
    scope_dir = TemporaryFolder(spark, _get_current_scratch_dir(spark), "scope")
    token = _scope.set(scope_dir.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def get_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if set, otherwise a new scratch directory."""
    return str(out_dir) if out_dir else new_scratch_dir(spark, "job")


def materialize(rows: DataFrame, **counts: Column) -> DataFrame:
    """Write ``rows`` to scratch storage once and return a DataFrame that reads the result.

    Each keyword argument is a predicate whose matching rows are counted during the write; see
    :func:`get_write_metrics`.
    """
    if rows in _metrics and not counts:
        return rows
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "step")
    observation = Observation()
    row_bytes_sql = " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in rows.schema
    )
    rows.observe(
        observation,
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum({row_bytes_sql}), 0) AS n_bytes"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    ).write.parquet(path)
    observed = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _metrics[materialized_df] = WriteMetrics(
        observed.pop("n_rows"), observed.pop("n_bytes"), observed
    )
    _paths[materialized_df] = path
    return materialized_df


def materialize_scoped(
    spark: SparkSession, build: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of ``build`` and delete any intermediate results it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build(*args).select("*"))


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for df in dfs:
        if path := _paths.pop(df, None):
            root = _roots[df.sparkSession.sparkContext]
            root.remove_entry(path.removeprefix(f"{root.uri}/"))


def get_write_metrics(materialized_df: DataFrame) -> WriteMetrics:
    """Return the size and row counts of a DataFrame returned by :func:`materialize`."""
    return _metrics[materialized_df]


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size, which compressed file sizes understate."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_sql = f"{_WORD_BYTES}L * array_size({value_sql})"
    elif isinstance(data_type, ArrayType):
        item_size_sql = _bytes_sql("item", data_type.elementType)
        size_sql = (
            f"aggregate({value_sql}, 0L, (so_far, item) -> so_far + {item_size_sql})"
        )
    else:
        return f"{_WORD_BYTES}L"
    return f"{_WORD_BYTES}L + coalesce({size_sql}, 0)"
