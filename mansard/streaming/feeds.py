"""Sources and sinks for the streaming jobs."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from mansard.session import get_parallelism
from mansard.sources.inputs import InputTable
from mansard.sources.scratch import scratch_scope
from mansard.sources.tables import KeyedTable, SplitTable

# Minimum number of micro-batches per replay; more are used if they would otherwise be too large.
REPLAY_BATCHES = 3
MAX_FILES_PER_TASK = 4


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_as_stream(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    columns: Sequence[str],
    job_dir: str,
) -> DataFrame:
    """Replay all rows of an input table as a stream of several micro-batches.

    On every start, the table's new files are split into a staging table that tracks its source
    files, and the stream reads all staged data. As with any file stream, rows must arrive in new
    files. To stream a folder of many files in place, use :func:`read_parquet_stream`.
    """
    df = table(spark, data_dir).select(*columns)
    bucket = F.pmod(F.monotonically_increasing_id(), F.lit(REPLAY_BATCHES))
    staging = SplitTable(spark, f"{job_dir}/inbox", bucket)
    paths = {uri[uri.rindex(table.path("")) :]: unquote(uri) for uri in df.inputFiles()}
    new_files = sorted(paths.keys() - staging.sources())
    if new_files or not staging.exists():
        new_df = spark.read.schema(df.schema).parquet(*map(paths.get, new_files))
        staging.append(new_df, sources=new_files)

    latest_files = (
        spark.read.schema(df.schema).parquet(staging.folders()[-1]).inputFiles()
    )
    files_per_batch = min(
        len(latest_files) // REPLAY_BATCHES, MAX_FILES_PER_TASK * get_parallelism(spark)
    )
    # Glob only committed folders, so files from an interrupted write never enter the stream.
    committed = ",".join(commit.folder for commit in staging.live_commits())
    return read_parquet_stream(
        spark, f"{staging.path}/{{{committed}}}", df.schema, max(1, files_per_batch)
    )


def build_batch_writer(
    changes: DataFrame, job_dir: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that passes ``handler`` each micro-batch and a name stable across restarts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(changes.sparkSession):
            handler(batch_df, f"batch {batch_id}")

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(process_batch)
    )


def build_upsert_writer(
    changes: DataFrame, job_dir: str, table: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch of changes into ``table`` exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if table.log.finished(batch_name):
            # Committed before a restart, but Spark saves its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_name)

    return build_batch_writer(changes, job_dir, upsert_batch)


def upsert_available(
    changes: DataFrame, keys: Sequence[str], job_dir: str
) -> DataFrame:
    """Upsert all available changes into the table at ``job_dir/table`` and return its rows."""
    table = KeyedTable(changes.sparkSession, f"{job_dir}/table", keys, changes.schema)
    run_available_now(build_upsert_writer(changes, job_dir, table))
    return table.read()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. To keep a stream running, start its writer instead."""
    writer.trigger(availableNow=True).start().awaitTermination()
