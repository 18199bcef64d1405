"""Monitor incoming download responses to track which sources are failing, and since when."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mansard.functions.numbers import is_not_true
from mansard.operators.repeats import deduplicate_rows
from mansard.operators.skew import lookup_join
from mansard.sources import inputs
from mansard.sources.landing import delivered_body
from mansard.sources.scratch import materialize, get_output_dir
from mansard.sources.tables import KeyedTable
from mansard.streaming.feeds import (
    run_available_now,
    build_batch_writer,
    replay_as_stream,
)

_ORDER_KEY_TYPE = "struct<fetched_at: timestamp, response_id: long>"
_COUNTS_SCHEMA = f"url string, n_answers long, n_failures long, n_editions long, last_success {_ORDER_KEY_TYPE}"
_FAILURE_SCHEMA = f"url string, turn {_ORDER_KEY_TYPE}"


class SourceHealth:
    """Health metrics per source, maintained without storing the full response history.

    Each URL has running counts, and the streaming state tracks the content hashes already seen.
    A late-arriving success can end a failure streak at any point, so failures since the last
    success are also stored until a later success supersedes them.
    """

    def __init__(self, manifest: DataFrame, job_dir: str):
        spark = manifest.sparkSession
        self.job_dir = job_dir
        self.sources = manifest.select("source_key", "url")
        self.tallies = KeyedTable(spark, f"{job_dir}/tallies", ["url"], _COUNTS_SCHEMA)
        self.streaks = KeyedTable(
            spark, f"{job_dir}/streaks", ["url", "turn"], _FAILURE_SCHEMA
        )
        self.health = KeyedTable(spark, f"{job_dir}/health", ["source_key"])

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        """Refresh every manifest source's health row and return the writer for further updates."""
        order_key = F.struct("fetched_at", "response_id")
        body = delivered_body()
        outcomes = responses.select(
            "url", order_key.alias("turn"), body.isNull().alias("failed")
        )
        hashes = responses.filter(body.isNotNull()).select(
            "url", F.sha2(body, 256).alias("body")
        )
        events = outcomes.unionByName(
            deduplicate_rows(hashes), allowMissingColumns=True
        )
        self.health.replace(
            self._per_source(self.tallies.read(), self.streaks.read(), "left")
        )
        return build_batch_writer(events, self.job_dir, self._apply)

    def _apply(self, events: DataFrame, batch_name: str) -> None:
        """Apply a micro-batch. A retry skips committed steps and repeats the rest identically."""
        events = materialize(events)
        deltas = materialize(_count_events(events))
        self.tallies.upsert(
            _merge_counts(deltas.unionByName(self.tallies.read(wanted=deltas))),
            batch_name,
        )

        counts = materialize(self.tallies.read(wanted=deltas))
        new_failures = events.filter("failed").selectExpr(
            "url", "turn", "true AS is_new"
        )
        all_failures = (
            self.streaks.read()
            .withColumn("is_new", F.lit(False))
            .unionByName(new_failures)
        )
        is_open = is_not_true(F.col("turn") < F.col("last_success"))
        failures = materialize(
            lookup_join(all_failures, counts, ["url"])
            .groupBy("url", "turn", is_open.alias("is_open"))
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        self.streaks.upsert(
            failures.filter("is_open AND is_new").select("url", "turn"),
            batch_name,
            deletes=failures.filter("NOT is_open AND NOT is_new"),
        )
        self.health.upsert(
            self._per_source(counts, failures.filter("is_open"), "inner"), batch_name
        )

    def _per_source(self, counts: DataFrame, streaks: DataFrame, how: str) -> DataFrame:
        streak_lengths = streaks.groupBy("url").agg(
            F.count("*").alias("failure_streak")
        )
        url_metrics = counts.join(streak_lengths, "url", "left").select(
            "url",
            "n_answers",
            "n_failures",
            F.col("last_success.fetched_at").alias("last_success_at"),
            "failure_streak",
            "n_editions",
        )
        return (
            lookup_join(self.sources, url_metrics, ["url"], how).drop("url").fillna(0)
        )


def _count_events(events: DataFrame) -> DataFrame:
    """Aggregate events by URL. Each is a response, ordered by ``turn``, or a new ``body`` hash."""
    return events.groupBy("url").agg(
        F.count("turn").alias("n_answers"),
        F.count_if("failed").alias("n_failures"),
        F.count("body").alias("n_editions"),
        F.max(F.when(~F.col("failed"), F.col("turn"))).alias("last_success"),
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_answers", "n_failures", "n_editions")
    ]
    return counts.groupBy("url").agg(
        *sum_exprs, F.max("last_success").alias("last_success")
    )


def stream_source_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each source's failures, last success and number of distinct content versions."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/source_health"
    monitor = SourceHealth(inputs.manifest(spark, data_dir), job_dir)
    responses = replay_as_stream(
        spark, inputs.responses, data_dir, inputs.responses.schema.names, job_dir
    )
    run_available_now(monitor.writer(responses))
    return monitor.health.read()
