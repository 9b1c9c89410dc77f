"""Price analytics for product listings on Apache Spark."""

__version__ = "0.1.0"
