"""Spark's CSV reader and writer, configured for the standard CSV dialect.

Quotes are escaped by doubling, backslashes are literal, quoted fields may span lines, and leading
and trailing whitespace is preserved. Spark's defaults differ on all four.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | None = None,
    separator: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read plain or gzipped CSV from files, directories or globs that share the same header.

    Without ``schema``, all columns are strings and a header mismatch is an error. A ``schema``
    must list all columns in file order. Disable ``multi_line`` for large uncompressed files
    without quoted line breaks so that Spark can split them across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, sep=separator, multiLine=multi_line)
    return reader.csv(paths, schema=schema, enforceSchema=schema is not None)


def write_csv(
    df: DataFrame, path: str, separator: str = ",", compression: str | None = None
) -> None:
    """Write CSV part files to a new directory, each with a header. Nulls become empty fields."""
    writer = df.write.options(**_CSV_OPTIONS, sep=separator, lineSep="\n")
    writer.option("zlib.compress.level", "BEST_SPEED").csv(
        path, compression=compression
    )
