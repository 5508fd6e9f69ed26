"""Purchase history and order analytics for a wine shop, on Apache Spark."""

__version__ = "0.1.0"
