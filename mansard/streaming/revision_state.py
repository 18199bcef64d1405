"""Deed state from the correction feed, where revisions arrive split, duplicated or out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import finite_or_null
from mansard.operators.repeats import deduplicate_rows
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.streaming.feeds import upsert_available, replay_as_stream

FEED_COLUMNS = (
    "id_mutation",
    "revision_id",
    "is_deleted",
    "valeur_fonciere",
    "received_at",
)


def compute_deed_states(revisions: DataFrame) -> DataFrame:
    """Return each deed's latest revision, its values, and the number of distinct revisions.

    Each value is a max ordered first by ``revision_id``, so arrival order is irrelevant and a
    deed's state has a fixed size. Revisions are deduplicated and counted, not collected in a set.
    """
    parsed_df = revisions.filter(cells.text("id_mutation").isNotNull()).select(
        "id_mutation",
        "revision_id",
        "is_deleted",
        finite_or_null(cells.number("valeur_fonciere")).alias("price"),
        (-F.unix_micros("received_at")).alias("earliness"),
    )
    distinct_df = deduplicate_rows(parsed_df.select("id_mutation", "revision_id"))

    def latest_value(column: str) -> Column:
        return F.max(F.struct("revision_id", column))[column]

    return (
        parsed_df.unionByName(
            distinct_df.withColumn("sighting", F.lit(1)), allowMissingColumns=True
        )
        .groupBy("id_mutation")
        .agg(
            F.max("revision_id").alias("revision_id"),
            F.count("sighting").alias("n_revisions"),
            latest_value("is_deleted").alias("is_deleted"),
            F.when(~latest_value("is_deleted"), latest_value("price")).alias("price"),
            F.timestamp_micros(-latest_value("earliness")).alias("received_at"),
        )
    )


def stream_revision_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the correction feed and upsert each deed's latest state into a table."""
    job_dir = f"{get_output_dir(spark, out_dir)}/streams/revision_state"
    revisions = replay_as_stream(
        spark, inputs.revisions, data_dir, FEED_COLUMNS, job_dir
    )
    return upsert_available(compute_deed_states(revisions), ["id_mutation"], job_dir)
