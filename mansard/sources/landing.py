"""Download the sources in a manifest to the bronze directory, byte for byte.

Each distinct URL is fetched once, Spark maps each filename to a response body, and tasks write the
files. Response bodies come from the network or from a table of recorded responses.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.numbers import is_not_true
from mansard.operators.skew import lookup_join
from mansard.session import get_parallelism
from mansard.sources import file_tasks
from mansard.sources.file_lists import for_each_file, is_plain_filename
from mansard.sources.file_tasks import HTTP_OK
from mansard.sources.folders import TemporaryFolder
from mansard.sources.scratch import materialize, get_write_metrics

logger = logging.getLogger(__name__)


def delivered_body() -> Column:
    """Return the recorded response body, which may be empty, or null if the fetch failed."""
    return F.when(F.col("http_status") == HTTP_OK, F.coalesce("body", F.lit(b"")))


@dataclass(frozen=True)
class NetworkOrigin:
    """Downloads sources on the executors. Pass a custom ``opener`` for proxies or credentials."""

    opener: file_tasks.Opener = file_tasks.open_url

    def answers(
        self, manifest_df: DataFrame, bronze_dir: str, drafts: str
    ) -> DataFrame:
        """Return each URL's HTTP status, body size, SHA-256 and staged path (``held_at``)."""
        return for_each_file(
            manifest_df.select("url").distinct(),
            bronze_dir,
            partial(file_tasks.download, opener=self.opener, drafts=drafts),
            "url string, http_status int, n_bytes long, sha256 string, held_at string",
        )

    def contents(self, files_df: DataFrame) -> DataFrame:
        """Return write task inputs: filenames, staged path and whether the download is shared."""
        usage_df = files_df.groupBy("held_at").agg(
            (F.count("*") > 1).alias("is_shared")
        )
        return lookup_join(files_df, usage_df, ["held_at"]).select(
            F.array("filename").alias("filenames"), "held_at", "is_shared"
        )


@dataclass(frozen=True, eq=False)
class RecordedResponses:
    """Replays the latest or earliest recorded response for each URL."""

    responses: DataFrame
    newest: bool = True

    def answers(
        self, manifest_df: DataFrame, bronze_dir: str, drafts: str
    ) -> DataFrame:
        """Return response metadata for each URL. Bodies are hashed before the shuffle."""
        return self._chosen().drop("fetched_at")

    def arrivals(self, manifest_df: DataFrame) -> DataFrame:
        """Return the fetch time of each successfully fetched ``filename`` as ``received_at``."""
        successful_df = self._chosen().filter(F.col("http_status") == HTTP_OK)
        return (
            lookup_join(manifest_df, successful_df.select("url", "fetched_at"), ["url"])
            .groupBy("filename")
            .agg(F.max_by("fetched_at", "source_key").alias("received_at"))
        )

    def _chosen(self) -> DataFrame:
        body = delivered_body()
        response = F.struct(
            "fetched_at",
            F.col("response_id").alias("held_at"),
            "http_status",
            F.length(body).cast("long").alias("n_bytes"),
            F.sha2(body, 256).alias("sha256"),
        )
        selected_response = F.max(response) if self.newest else F.min(response)
        per_url_df = self.responses.groupBy("url").agg(
            selected_response.alias("answer")
        )
        return per_url_df.select("url", "answer.*")

    def contents(self, files_df: DataFrame) -> DataFrame:
        """Return write task inputs: filenames and their response body.

        Each body is copied at most once per task, regardless of how many files share it.
        """
        bucket = F.pmod(
            F.xxhash64("filename"), F.lit(get_parallelism(files_df.sparkSession))
        )
        buckets_df = files_df.groupBy("held_at", bucket).agg(
            F.collect_list("filename").alias("names")
        )
        bodies_df = self.responses.select(F.col("response_id").alias("held_at"), "body")
        return buckets_df.join(bodies_df, "held_at").selectExpr(
            "sort_array(names) AS filenames", "body"
        )


Origin = NetworkOrigin | RecordedResponses


def ingest(
    manifest_df: DataFrame,
    bronze_dir: str,
    origin: Origin = NetworkOrigin(),
    must_write: bool = False,
) -> DataFrame:
    """Write each source in ``manifest_df`` to ``bronze_dir`` and return a per-source report.

    ``status`` is ``fetch_failed`` unless the server returned 200, ``write_failed`` if the filename
    is not a valid direct child of the directory or the write fails, and ``ok`` otherwise. A failed
    source does not block others and leaves its existing file unchanged. When sources share a
    filename, the fetched source with the highest ``source_key`` is written. Safe to rerun.

    Set ``must_write`` to raise on storage errors if the caller will not check the report.
    """
    staging_dir = TemporaryFolder(manifest_df.sparkSession, bronze_dir, "_incoming")
    staging_name = staging_dir.uri.rpartition("/")[2]
    try:
        sources_df = lookup_join(
            manifest_df,
            origin.answers(manifest_df, bronze_dir, staging_name),
            ["url"],
            "left",
        )
        is_writable = F.col("sha256").isNotNull() & is_plain_filename()
        files_df = (
            sources_df.filter(is_writable)
            .groupBy("filename")
            .agg(F.max_by("held_at", "source_key").alias("held_at"))
        )
        write_files = partial(file_tasks.put, drafts=staging_name)
        failed_writes_df = materialize(
            for_each_file(
                origin.contents(files_df),
                bronze_dir,
                write_files,
                "filename string, error string",
            )
        )
    finally:
        staging_dir.remove()

    if get_write_metrics(failed_writes_df).n_rows:
        message = f"Some files could not be written, such as: {failed_writes_df.first()['error']}"
        if must_write:
            raise OSError(message)
        logger.warning(message)
        sources_df = lookup_join(sources_df, failed_writes_df, ["filename"], "left")
        is_writable &= F.col("error").isNull()
    status = (
        F.when(is_not_true(F.col("http_status") == HTTP_OK), "fetch_failed")
        .when(is_writable, "ok")
        .otherwise("write_failed")
    )
    return sources_df.select(
        "source_key",
        "filename",
        status.alias("status"),
        "http_status",
        *[
            F.when(is_writable, F.col(name)).alias(name)
            for name in ("n_bytes", "sha256")
        ],
    )
