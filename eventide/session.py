"""Session settings this library is designed around.

They are recommendations for the application that builds the session; the
library never changes a running session's settings itself.
"""

from __future__ import annotations

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions, and turn joins whose measured side is small into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Event times are epoch milliseconds rendered in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed stream state can be large (first-seen devices, running counts).
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Sizing for large inputs (terabytes and up): let adaptive execution aim at
# 256 MB post-shuffle partitions and read files in 256 MB splits. Also set
# spark.sql.shuffle.partitions to about the largest shuffle's bytes / 256 MB.
LARGE_INPUT_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_recommended(builder, large_inputs: bool = False):
    """Add :data:`RECOMMENDED_CONF` (and, for large inputs, :data:`LARGE_INPUT_CONF`)
    to a ``SparkSession.Builder``."""
    conf = dict(RECOMMENDED_CONF)
    if large_inputs:
        conf.update(LARGE_INPUT_CONF)
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder
