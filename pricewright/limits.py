"""Size thresholds at which operators switch from a simple plan to a fully distributed one.

Each is a regular Spark config property, so it can be set with `--conf` or `spark.conf.set`.
Thresholds affect only the execution plan, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeLimit:
    """A size threshold backed by a Spark config property."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows that a single task may sort for a running total.
TASK_ROWS = SizeLimit("spark.pricewright.taskRows", 250_000)

# Maximum rows and bytes for broadcasting a lookup table.
BROADCAST_ROWS = SizeLimit("spark.pricewright.broadcastRows", 2_000_000)
BROADCAST_BYTES = SizeLimit("spark.pricewright.broadcastBytes", 64 * 2**20)

# Maximum number of keyword rules to compile into a single expression.
INLINE_RULES = SizeLimit("spark.pricewright.inlineRules", 400)
