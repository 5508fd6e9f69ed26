"""Per-group ranking and running aggregates that avoid shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    negative,
    struct,
    when,
)


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_cols`` values for each key; nulls rank lowest.

    This is an aggregation, so each task shuffles only one row per key.
    """
    value_cols = [column for column in df.columns if column not in keys]
    max_rows = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return max_rows.select(
        *(column if column in keys else f"_row.{column}" for column in df.columns)
    )


def most_frequent(item: Column | str, count: Column | str) -> Column:
    """Aggregate to the non-null item with the highest count, breaking ties by the smallest item."""
    return min_by(item, when(isnotnull(item), struct(negative(count), item)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit in each
    task before the shuffle, so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def aggregate_preceding(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``: ``agg_func`` (sum, min or max) of ``value`` over the preceding rows in each group.

    A plain window would sort an entire group in one task. Instead ``chunk``, a coarse version of the ordering such
    as the date of a timestamp, splits each group into chunks that are sorted independently. One summary row per
    chunk supplies the aggregate of all earlier chunks. The first row of a group gets null. ``df`` is read twice.
    """
    direction = desc if descending else asc

    def running_agg(
        partition_by: Sequence[Column | str], order_by: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_func(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    chunked = df.withColumns(
        {"_chunk": chunk, output_col: value, "_carried": lit(False)}
    )
    chunk_aggs = chunked.groupBy(*keys, "_chunk").agg(
        agg_func(output_col).alias(output_col)
    )
    prefixes = chunk_aggs.withColumns(
        {output_col: running_agg(keys, [direction("_chunk")]), "_carried": lit(True)}
    )
    return (
        chunked.unionByName(prefixes, allowMissingColumns=True)
        .withColumn(
            output_col,
            running_agg([*keys, "_chunk"], [desc("_carried"), *map(direction, order)]),
        )
        .filter(~col("_carried"))
        .drop("_chunk", "_carried")
    )
