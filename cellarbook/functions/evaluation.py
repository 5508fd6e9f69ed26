"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id, when


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, even if downstream filters or joins reference it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression. Spark skips
    this for nondeterministic projections, so the wrapper adds an always-true nondeterministic condition.
    """
    return when(spark_partition_id() >= 0, expr)
