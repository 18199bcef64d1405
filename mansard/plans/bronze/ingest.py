"""Jobs that ingest the manifest's sources into bronze by replaying recorded responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.sources import inputs
from mansard.sources.file_lists import compute_file_digests, get_manifest_files
from mansard.sources.landing import Origin, RecordedResponses, ingest
from mansard.sources.scratch import get_output_dir


def get_bronze_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the raw file directory for the given ``out_dir``."""
    return f"{get_output_dir(spark, out_dir)}/bronze"


def _ingest_recorded_responses(
    spark: SparkSession, data_dir: str, bronze_dir: str, newest: bool = True
) -> DataFrame:
    origin = RecordedResponses(inputs.responses(spark, data_dir), newest)
    return ingest(inputs.manifest(spark, data_dir), bronze_dir, origin)


def land_sources(spark: SparkSession, data_dir: str, bronze_dir: str) -> DataFrame:
    """Ingest all sources and return the filenames that may now exist in ``bronze_dir``.

    A write error fails the job, since a file would otherwise be silently missing.
    """
    manifest = inputs.manifest(spark, data_dir)
    origin = RecordedResponses(inputs.responses(spark, data_dir))
    ingest(manifest, bronze_dir, origin, must_write=True)
    return get_manifest_files(manifest)


def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every source into the bronze directory and report its status, size and digest."""
    return _ingest_recorded_responses(spark, data_dir, get_bronze_dir(spark, out_dir))


def bronze_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every source and report only its status: stored, fetch failed or write failed."""
    return bronze_ingest(spark, data_dir, out_dir).select(
        "source_key", "status", "http_status"
    )


def bronze_land(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every source, then list the size and digest of each file in the bronze directory."""
    bronze_dir = get_bronze_dir(spark, out_dir)
    return compute_file_digests(land_sources(spark, data_dir, bronze_dir), bronze_dir)


def bronze_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-ingest into an existing bronze directory and report the state of each file.

    The directory is seeded from each URL's oldest response, then refreshed from its latest.
    """
    bronze_dir = get_bronze_dir(spark, out_dir)
    _ingest_recorded_responses(spark, data_dir, bronze_dir, newest=False)
    origin = RecordedResponses(inputs.responses(spark, data_dir))
    return refresh(inputs.manifest(spark, data_dir), bronze_dir, origin)


def refresh(manifest: DataFrame, bronze_dir: str, origin: Origin) -> DataFrame:
    """Ingest into a directory that may already contain files, and compare digests before and after.

    A file is ``new``, ``changed`` or ``unchanged`` if this run wrote it. Otherwise it is ``stale``
    if a previous version remains, and ``absent`` if there is none.
    """
    files = get_manifest_files(manifest)
    digests_before = compute_file_digests(files, bronze_dir).selectExpr(
        "filename", "sha256 AS sha256_before"
    )
    report = ingest(manifest, bronze_dir, origin)
    digests_after = compute_file_digests(files, bronze_dir).selectExpr(
        "filename", "sha256 AS sha256_after"
    )

    stored = F.col("stored")
    existed = F.col("sha256_before").isNotNull()
    state = (
        F.when(~stored & existed, "stale")
        .when(~stored, "absent")
        .when(~existed, "new")
        .when(F.col("sha256_before") == F.col("sha256_after"), "unchanged")
        .otherwise("changed")
    )
    return (
        report.groupBy("filename")
        .agg(F.bool_or(F.col("status") == "ok").alias("stored"))
        .join(digests_before, "filename", "left")
        .join(digests_after, "filename", "left")
        .select("filename", state.alias("state"), "sha256_before", "sha256_after")
    )
