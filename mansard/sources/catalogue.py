"""Bronze file validation. The *catalogue* records each file's status and header.

Only valid files are read downstream, so loading a file is all-or-nothing and a cluster failure is
never mistaken for a corrupt file.

Neither gzip nor quoted CSV is splittable. To avoid straggler tasks, an oversized file is unpacked
once into row-aligned splits (``pieces``), which are then validated and read in parallel.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.session import MIN_SPLIT_FILE_BYTES, get_parallelism
from mansard.sources import file_tasks
from mansard.sources.datasets import CSV_DATASETS, Dataset, per_dataset
from mansard.sources.file_lists import for_each_file
from mansard.sources.folders import Folder
from mansard.sources.scratch import materialize, get_write_metrics, new_scratch_dir

logger = logging.getLogger(__name__)

LOADED = "loaded"

_METADATA_SCHEMA = (
    "filename string, n_bytes long, member int, fault string, header array<string>, "
    "n_rows long, widest_row int, is_regular boolean, pieces array<string>"
)


def inspect_files(
    files: DataFrame,
    bronze_dir: str,
    datasets: Sequence[Dataset] = CSV_DATASETS,
    count_rows: bool = False,
) -> DataFrame:
    """Build the catalogue for the ``files`` that exist and belong to one of ``datasets``.

    ``status`` is the first matching error among ``empty``, ``bad_gzip``, ``bad_encoding``,
    ``endless_row``, ``missing_column`` and ``long_row``, otherwise ``loaded``. ``header`` holds the
    labels of any file that is readable as text. ``n_rows`` is only reliable with ``count_rows``,
    which is more expensive.
    """
    options = {
        "separator": per_dataset(datasets, lambda d: d.separator),
        "gzipped": per_dataset(datasets, lambda d: d.gzipped),
        "count_rows": per_dataset(
            datasets, lambda d: count_rows or d.rejects_long_rows
        ),
    }
    max_bytes = MIN_SPLIT_FILE_BYTES.of(files.sparkSession)
    is_large = F.col("n_bytes") > max_bytes
    inspect_small = partial(file_tasks.inspect_csv, max_bytes=max_bytes)
    requests = files.withColumns(options).dropna(subset="separator")
    catalogue = _with_status(
        for_each_file(requests, bronze_dir, inspect_small, _METADATA_SCHEMA),
        datasets,
        large=is_large,
    )
    if get_write_metrics(catalogue).counts["large"]:
        (total_bytes,) = catalogue.agg(F.sum("n_bytes")).first()
        large_files = (
            catalogue.filter(is_large)
            .select("filename", "n_bytes")
            .withColumns(options)
        )
        small_files = catalogue.filter(~is_large).drop("dataset", "status")
        catalogue = _with_status(
            small_files.unionByName(
                _inspect_large_files(large_files, bronze_dir, total_bytes)
            ),
            datasets,
        )
    return _log_catalogue(catalogue)


def inspect_archives(files: DataFrame, bronze_dir: str, dataset: Dataset) -> DataFrame:
    """Catalogue the CSV members of a dataset's ZIP files, marking corrupt archives ``bad_zip``."""
    inspect = partial(file_tasks.inspect_archive, separator=dataset.separator)
    metadata = for_each_file(
        files.filter(dataset.owns_file()), bronze_dir, inspect, _METADATA_SCHEMA
    )
    return _log_catalogue(_with_status(metadata, [dataset]))


def get_valid_files(catalogue: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the dataset's catalogue entries that passed validation."""
    return catalogue.filter(
        (F.col("dataset") == dataset.name) & (F.col("status") == LOADED)
    )


def get_invalid_files(catalogue: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their error status."""
    return catalogue.filter(F.col("status") != LOADED).select(
        "filename", "dataset", "status"
    )


def _inspect_large_files(
    files: DataFrame, bronze_dir: str, total_bytes: int
) -> DataFrame:
    """Inspect large files, first splitting any that exceed twice the average bytes per task."""
    spark = files.sparkSession
    is_oversized = F.col("n_bytes") > 2 * total_bytes / get_parallelism(spark)
    oversized, remaining = (
        files.filter(condition).drop("n_bytes")
        for condition in (is_oversized, ~is_oversized)
    )

    def inspect(requests: DataFrame) -> DataFrame:
        return for_each_file(
            requests, bronze_dir, file_tasks.inspect_csv, _METADATA_SCHEMA
        )

    splits_dir = Folder(spark, new_scratch_dir(spark, "pieces"))
    splits_dir.create()
    split_csv = partial(
        file_tasks.cut_csv,
        pieces_uri=splits_dir.uri,
        piece_bytes=MIN_SPLIT_FILE_BYTES.of(spark),
    )
    file_metadata = materialize(
        for_each_file(
            oversized.drop("count_rows"), bronze_dir, split_csv, _METADATA_SCHEMA
        )
    )
    splits = file_metadata.select("filename", F.explode("pieces").alias("piece")).join(
        oversized, "filename"
    )
    return inspect(remaining).unionByName(
        _merge_split_metadata(file_metadata, inspect(splits))
    )


def _merge_split_metadata(
    file_metadata: DataFrame, split_metadata: DataFrame
) -> DataFrame:
    """Aggregate per-split metadata into one row per source file."""
    file_stats = split_metadata.groupBy("filename").agg(
        F.max("fault").alias("piece_fault"),
        F.when(F.count("fault") == 0, F.max("header")).alias("header"),
        F.sum("n_rows").alias("n_rows"),
        F.max("widest_row").alias("widest_row"),
        F.bool_and("is_regular").alias("is_regular"),
    )
    return (
        file_metadata.select("filename", "n_bytes", "member", "fault", "pieces")
        .join(file_stats, "filename", "left")
        .withColumn("fault", F.coalesce("fault", "piece_fault"))
        .drop("piece_fault")
    )


def _content_error(dataset: Dataset) -> Column:
    required = F.lit(list(dataset.required_labels)).cast("array<string>")
    has_long_row = F.col("widest_row") > F.array_size("header")
    return F.when(
        F.array_size(F.array_except(required, "header")) > 0, "missing_column"
    ).when(has_long_row & dataset.rejects_long_rows, "long_row")


def _with_status(
    metadata: DataFrame, datasets: Sequence[Dataset], **counts: Column
) -> DataFrame:
    status_columns = {
        "dataset": per_dataset(datasets, lambda dataset: dataset.name),
        "status": F.coalesce(
            "fault", per_dataset(datasets, _content_error), F.lit(LOADED)
        ),
    }
    counts |= {"faulty": F.col("status") != LOADED, "cut": F.col("pieces").isNotNull()}
    return materialize(metadata.withColumns(status_columns), **counts)


def _log_catalogue(catalogue: DataFrame) -> DataFrame:
    metrics = get_write_metrics(catalogue)
    if metrics.counts["faulty"]:
        logger.warning(
            "%d of %d bronze files do not load",
            metrics.counts["faulty"],
            metrics.n_rows,
        )
    return catalogue
