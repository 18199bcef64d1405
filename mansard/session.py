"""Spark session setup with the recommended tuning settings.

These settings do not affect results; every job also runs on an externally created session.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs and micro-batches repeat the same operations, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class Setting(NamedTuple):
    """A session-configurable size threshold at which jobs switch execution strategy."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups and files up to these sizes are never worth splitting across tasks.
MIN_HOT_GROUP_ROWS = Setting("spark.mansard.minHotGroupRows", 100_000)
MIN_SPLIT_FILE_BYTES = Setting("spark.mansard.minCutFileBytes", 16 * 1024 * 1024)

# Smaller files are cheaper to read directly in tasks than to pass to Spark's CSV reader by path.
MIN_SCAN_FILE_BYTES = Setting("spark.mansard.minScanFileBytes", 256 * 1024)

# Maximum in-memory size of a broadcast table.
MAX_BROADCAST_BYTES = Setting("spark.mansard.maxBroadcastBytes", 32 * 1024 * 1024)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("mansard")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of partitions for wide transformations on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
