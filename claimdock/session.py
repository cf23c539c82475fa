"""Spark session setup and the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Split skewed join partitions even if a later aggregation could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The rows of a hot key compress well, so a skewed partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # HotSpot does not JIT-compile larger methods, so wide projections are faster in split methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Mail and cells are expensive to process per stored byte, and message files are small.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Each Arrow batch has several off-heap copies, and processing it in Python needs additional memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark clean up its checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording call sites costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable size at which a job switches execution strategy. Thresholds never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


#: Maximum rows per group that a single task may sort. Larger groups are split into ranges.
MAX_GROUP_ROWS = SizeThreshold("spark.claimdock.maxGroupRows", 20_000)
#: Maximum versions per key to replay at once. Longer histories are replayed in blocks.
REPLAY_BLOCK_SIZE = SizeThreshold("spark.claimdock.replayBlock", 512)
#: Maximum measured size of a join side to broadcast. Larger sides are shuffled.
MAX_BROADCAST_BYTES = SizeThreshold("spark.claimdock.broadcastBytes", 32 << 20)
#: Maximum graph edges that a task may hold in memory at once.
MAX_EDGES_IN_MEMORY = SizeThreshold("spark.claimdock.linksInMemory", 500_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("claimdock")
    if master:
        builder = builder.master(master)
    return apply_sql_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_sql_settings(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` to a running session without overriding explicitly set values."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
