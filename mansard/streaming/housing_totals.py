"""Running totals of financed dwellings, counting only the latest version of each programme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mansard.functions.numbers import null_to_zero
from mansard.plans.changes.programmes import PROGRAMME_KEYS, get_latest_versions
from mansard.plans.silver.housing import DWELLINGS_COLUMN
from mansard.schemas import HOUSING_TOTAL, PARIS_DISTRICTS
from mansard.sources import inputs
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import KeyedTable, Table
from mansard.streaming.feeds import (
    run_available_now,
    build_batch_writer,
    replay_as_stream,
)

FEED_COLUMNS = ("identifiant", "date_maj", HOUSING_TOTAL, "arrondissement", "bailleur")

_TOTALS_SCHEMA = "arrondissement double, n_programmes long, n_dwellings long"


class HousingTotals:
    """Programme and dwelling counts per district, updated incrementally by each micro-batch."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.job_dir = job_dir
        self.totals = Table(spark, f"{job_dir}/totals", _TOTALS_SCHEMA)
        self.counted = KeyedTable(spark, f"{job_dir}/counted_versions", PROGRAMME_KEYS)

    def writer(self, housing: DataFrame) -> DataStreamWriter:
        """Build the stream writer that maintains the totals."""
        return build_batch_writer(
            get_latest_versions(housing), self.job_dir, self._apply
        )

    def _apply(self, versions: DataFrame, batch_name: str) -> None:
        versions = materialize(versions)
        deltas = _compute_deltas(versions, sign=1)
        if self.counted.exists():
            retractions = _compute_deltas(self.counted.read(wanted=versions), sign=-1)
            deltas = deltas.unionByName(retractions).unionByName(self.totals.read())
        totals = deltas.groupBy("arrondissement").agg(
            F.sum("n_programmes").alias("n_programmes"),
            F.sum("n_dwellings").alias("n_dwellings"),
        )
        # Commit the totals first: until then, a retry still needs to read the previous versions.
        self.totals.replace(totals.filter(F.col("n_programmes") > 0), batch_name)
        self.counted.upsert(versions, batch_name)


def _compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.filter(F.col("arrondissement").between(*PARIS_DISTRICTS)).select(
        "arrondissement",
        F.lit(sign).alias("n_programmes"),
        (null_to_zero(DWELLINGS_COLUMN) * sign).alias("n_dwellings"),
    )


def stream_housing_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running totals of programmes and financed dwellings per district."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/housing_totals"
    job = HousingTotals(spark, job_dir)
    run_available_now(
        job.writer(
            replay_as_stream(spark, inputs.housing, data_dir, FEED_COLUMNS, job_dir)
        )
    )
    return job.totals.read()
