"""Row deduplication for batch and streaming data, and checksums to detect duplicate tables."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Streaming state never expires, so late duplicates are dropped too.

    In batch mode, Spark partially aggregates duplicates before the shuffle. In streaming mode it
    does not, and would send every copy of a row to one task, so each Arrow batch is deduplicated
    map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates()


def content_checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for a string checksum that is independent of row order."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.concat_ws("/", F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))
