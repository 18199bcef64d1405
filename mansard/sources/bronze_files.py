"""Readers for bronze files, which may be corrupt or have different headers.

Each file is parsed with Arrow's CSV semantics, independently of the other files. Large files for
which inspection shows that Spark's reader gives the same result are grouped by header and read
natively instead, which enables predicate pushdown and column pruning.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.schemas import HOUSING_LABELS, SALE_COLUMNS, build_string_schema
from mansard.session import MIN_SCAN_FILE_BYTES
from mansard.sources import file_tasks
from mansard.sources.catalogue import get_invalid_files, inspect_files, get_valid_files
from mansard.sources.csv_files import read_csv, write_csv
from mansard.sources.datasets import Dataset
from mansard.sources.file_lists import discover_files, repartition_files
from mansard.sources.folders import Folder
from mansard.sources.literals import create_small_dataframe
from mansard.sources.scratch import get_write_metrics

logger = logging.getLogger(__name__)

# Matches the column limit of Spark's CSV reader.
MAX_COLUMNS = 20_480

# Spark's reader needs an explicit path list and one scan per distinct header. Use it for the
# largest files with the most common headers, and read the rest with Arrow in tasks.
MAX_SCANNED_PATHS = 100_000
MAX_SCANS = 8


class LoadError(Exception):
    """Raised when a dataset's files are missing or unreadable."""


def read_cells(
    catalogue: DataFrame, bronze_dir: str, dataset: Dataset, positions: Column
) -> DataFrame:
    """Return ``filename`` and ``cells`` for every data row in the dataset's valid files.

    ``positions`` is computed from each file's ``header`` and selects the fields to read.
    """
    return _read_in_tasks(
        _list_file_parts(catalogue, bronze_dir, dataset), bronze_dir, dataset, positions
    )


def _list_file_parts(
    catalogue: DataFrame, bronze_dir: str, dataset: Dataset
) -> DataFrame:
    """Return one row per valid file, ZIP member or split (``piece``), with its ``path``."""
    file_path = F.concat(F.lit(f"{bronze_dir}/"), "filename")
    files = get_valid_files(catalogue, dataset).withColumn(
        "piece", F.explode_outer("pieces")
    )
    return files.withColumns(
        {"path": F.coalesce("piece", file_path), "labels": _deduplicate_labels()}
    )


def _read_in_tasks(
    parts: DataFrame, bronze_dir: str, dataset: Dataset, positions: Column
) -> DataFrame:
    requests = parts.select("filename", "member", "piece", positions.alias("positions"))
    uri = Folder(parts.sparkSession, bronze_dir).uri
    read = partial(file_tasks.read_cells, uri, dataset.separator, dataset.gzipped)
    return repartition_files(requests).mapInArrow(
        read, "filename string, cells array<string>"
    )


def _deduplicate_labels() -> Column:
    """Add suffixes to duplicate labels in a file's ``header``: ``a, a`` becomes ``a, a.1``."""

    def disambiguate(label: Column, index: Column) -> Column:
        n_previous = F.array_size(
            F.filter(F.slice("header", 1, index), lambda other: other == label)
        )
        return F.when(n_previous == 0, label).otherwise(
            F.concat_ws(".", label, n_previous)
        )

    return F.transform("header", disambiguate)


def collect_header_labels(catalogue: DataFrame, dataset: Dataset) -> list[str]:
    """Collect the distinct labels of the dataset's valid files, ordered by header position."""
    labels = (
        get_valid_files(catalogue, dataset)
        .select(F.posexplode(_deduplicate_labels()).alias("position", "label"))
        .groupBy("label")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "label")
        .take(MAX_COLUMNS + 1)
    )
    if len(labels) > MAX_COLUMNS:
        raise LoadError(
            f"The {dataset.name} files have more than {MAX_COLUMNS} different labels"
        )
    return [row["label"] for row in labels]


def _to_column_names(labels: Sequence[str]) -> list[str]:
    """Convert labels to column names, suffixing those that collide because Spark ignores case."""
    known_labels = {*SALE_COLUMNS, *HOUSING_LABELS.values()}
    canonical_labels = {
        label.lower(): label for label in [*reversed(labels), *known_labels]
    }
    return [
        (
            label
            if label and canonical_labels[label.lower()] == label
            else f"{label}_{index}"
        )
        for index, label in enumerate(labels)
    ]


def read_by_label(
    catalogue: DataFrame,
    bronze_dir: str,
    dataset: Dataset,
    labels: Sequence[str],
    filename: str | None = None,
) -> DataFrame:
    """Read the ``labels`` columns from all valid files as strings; missing columns are null.

    If ``filename`` is given, prepend a column of that name holding each row's source file.
    """
    spark = catalogue.sparkSession
    parts = _list_file_parts(catalogue, bronze_dir, dataset)
    names = _to_column_names(labels)
    paths_by_header = _group_paths_by_header(
        parts, dataset, with_filename=bool(filename)
    )

    def read_with_spark(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        column_map = dict(zip(header, _to_column_names(header)))
        df = read_csv(
            spark, paths, build_string_schema(column_map.values()), dataset.separator
        )
        columns = [
            F.expr(quoted(column_map[label]) if label in column_map else "string(NULL)")
            for label in labels
        ]
        return df.select(df.metadataColumn("_metadata")["file_name"], *columns)

    def read_with_arrow(file_parts: DataFrame) -> DataFrame:
        requested_labels = F.lit(list(labels)).cast("array<string>")
        positions = F.transform(
            requested_labels, lambda label: F.array_position(F.col("labels"), label)
        )
        df = _read_in_tasks(file_parts, bronze_dir, dataset, positions)
        return df.select(
            "filename", *[F.col("cells")[index] for index in range(len(labels))]
        )

    dfs = [read_with_spark(header, paths) for header, paths in paths_by_header.items()]
    scanned_paths = [(path,) for paths in paths_by_header.values() for path in paths]
    if not scanned_paths:
        dfs.append(read_with_arrow(parts))
    elif (
        len(scanned_paths) < get_write_metrics(catalogue).n_rows
        or get_write_metrics(catalogue).counts["cut"]
    ):
        remaining_parts = parts.join(
            create_small_dataframe(spark, scanned_paths, "path string"),
            "path",
            "left_anti",
        )
        dfs.append(read_with_arrow(remaining_parts))
    df = reduce(DataFrame.union, dfs).toDF("file", *map(str, range(len(names))))
    return df.toDF(filename, *names) if filename else df.drop("file").toDF(*names)


def _group_paths_by_header(
    parts: DataFrame, dataset: Dataset, with_filename: bool
) -> dict[tuple, list[str]]:
    """Group the paths eligible for Spark's CSV reader by header.

    Spark infers gzip from the extension and expands globs, so paths must have the expected
    extension and no glob characters.
    """
    extension = r"\.gz" if dataset.gzipped else r"\.csv"
    is_split = F.col("piece").isNotNull()
    eligible = parts.filter(
        F.col("is_regular")
        & (F.col("n_bytes") >= MIN_SCAN_FILE_BYTES.of(parts.sparkSession))
        & (F.array_size("header").between(1, MAX_COLUMNS) & F.col("member").isNull())
        & (is_split | F.col("filename").rlike(rf"^[\w./-]+{extension}\z"))
        & ~F.col("path").rlike(r"[*?\[\]{}\\]")
    )
    if with_filename:
        eligible = eligible.filter(~is_split & ~F.col("filename").contains("/"))
    largest_first = eligible.orderBy(F.desc("n_bytes"), "path").select("labels", "path")
    paths_by_header: dict[tuple, list[str]] = {}
    for header, path in largest_first.take(MAX_SCANNED_PATHS):
        paths_by_header.setdefault(tuple(header), []).append(path)
    return dict(
        sorted(paths_by_header.items(), key=lambda item: -len(item[1]))[:MAX_SCANS]
    )


def load_dataset(
    spark: SparkSession,
    bronze_dir: str,
    dataset: Dataset,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Read all files of a dataset as strings, selecting ``labels`` or all columns by default.

    Raises :class:`LoadError` if no files are found or any file fails validation.
    """
    catalogue = inspect_files(
        discover_files(spark, bronze_dir, dataset.prefix), bronze_dir, [dataset]
    )
    if not get_write_metrics(catalogue).n_rows:
        raise LoadError(f"No {dataset.prefix}* file in {bronze_dir}")
    if get_write_metrics(catalogue).counts["faulty"]:
        invalid_file = get_invalid_files(catalogue).first()
        raise LoadError(
            f"{invalid_file['filename']} does not load: {invalid_file['status']}"
        )
    selected_labels = labels or collect_header_labels(catalogue, dataset)
    return read_by_label(catalogue, bronze_dir, dataset, selected_labels)


def load_or_empty(
    spark: SparkSession, bronze_dir: str, dataset: Dataset, labels: Sequence[str]
) -> tuple[DataFrame, LoadError | None]:
    """Like :func:`load_dataset`, but return ``(df, error)``, with ``df`` empty on a load error."""
    try:
        return load_dataset(spark, bronze_dir, dataset, labels), None
    except LoadError as error:
        logger.warning("Could not load %s: %s", dataset.name, error)
        return create_small_dataframe(spark, [], build_string_schema(labels)), error


def write_dataset(df: DataFrame, bronze_dir: str, dataset: Dataset) -> None:
    """Write a DataFrame to a new directory in the dataset's source file format."""
    compression = "gzip" if dataset.gzipped else None
    write_csv(df, f"{bronze_dir}/{dataset.prefix}", dataset.separator, compression)
