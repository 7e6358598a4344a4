"""SparkSession factory with the default configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join, which avoids sorting, when all partitions on one side fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    name: str = "fleetledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and `spark.checkpoint.dir` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
