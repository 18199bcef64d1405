"""File listings as DataFrames, and distributed per-file processing."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mansard.session import get_parallelism
from mansard.sources import file_tasks
from mansard.sources.folders import Folder
from mansard.sources.scratch import materialize

MAX_FILENAME_BYTES = 255


def is_plain_filename() -> Column:
    """Check that ``filename`` is a valid basename that does not allow path traversal."""
    name = F.col("filename")
    return ~name.rlike(r"[/\x00]|^\.{0,2}\z") & (
        F.octet_length(name) <= MAX_FILENAME_BYTES
    )


def get_manifest_files(manifest: DataFrame) -> DataFrame:
    """Return the manifest's distinct valid filenames, without listing the bronze directory."""
    return manifest.select("filename").where(is_plain_filename()).distinct()


def discover_files(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Recursively list non-hidden files, returning the relative paths that start with ``prefix``.

    A single task lists the top-level directory, then subdirectories are listed in parallel.
    """
    entries = _map_with_store(
        spark.range(0, 1, numPartitions=1).selectExpr("'' AS subfolder"),
        folder,
        file_tasks.FileStore.entries,
        "entry string, is_file boolean",
    )
    matching_entries = entries.where(
        F.col("entry").startswith(prefix) & ~F.col("entry").rlike("^[._]")
    )
    files = for_each_file(
        matching_entries, folder, file_tasks.files_below, "filename string"
    )
    return files.where(~F.col("filename").rlike("/[._]"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing to distribute the per-file work across all tasks."""
    # Hashing forces a separate shuffle, which Spark will not coalesce despite the small row size.
    partition_key = F.xxhash64(
        *[name for name, dtype in files.dtypes if dtype != "binary"]
    )
    return files.repartition(get_parallelism(files.sparkSession), partition_key)


def for_each_file(
    files: DataFrame, folder: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Repartition ``files`` and apply ``func`` to each row, passing it the folder's file store."""
    return _map_with_store(repartition_files(files), folder, func, schema)


def _map_with_store(
    df: DataFrame, folder: str, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    uri = Folder(df.sparkSession, folder).uri
    result_schema = StructType.fromDDL(schema)
    task = partial(file_tasks.for_each_file, func, uri, to_arrow_schema(result_schema))
    return df.mapInArrow(task, result_schema)


def get_modification_times(files: DataFrame, folder: str) -> DataFrame:
    """Return the modification time of each of the ``files`` in ``folder`` as ``received_at``."""
    schema = "filename string, received_at timestamp"
    return for_each_file(files, folder, file_tasks.modification_time, schema)


def compute_file_digests(files: DataFrame, folder: str) -> DataFrame:
    """Eagerly compute the size and SHA-256 of the ``files`` that currently exist in ``folder``."""
    schema = "filename string, n_bytes long, sha256 string"
    return materialize(for_each_file(files, folder, file_tasks.digest, schema))
