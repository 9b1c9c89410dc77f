"""SparkSession builder and default configuration for pricewright jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the call site of every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams checkpoint small DataFrames in every micro-batch; let Spark delete unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "pricewright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    The master, memory and checkpoint directory are left to the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
