"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cellarbook.operators.sizing import is_small, get_shuffle_partitions

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the rows.
HOT_KEY_CANDIDATES = 1000


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` with few rows per key, salting the hot keys.

    Rows with a hot key are salted with a hash of ``spread_by``, and the matching table rows are replicated for
    each salt value. Other keys add no overhead. Adaptive query execution can't handle this skew when the table
    was just aggregated on the join key, since it only splits joins that read directly from two shuffles.

    ``rows`` is read twice, so it should be a scan or a materialized result. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    key_hash = xxhash64(
        *(col(column).try_cast(rows.schema[column].dataType) for column in on)
    )
    hot_splits = {} if is_small(rows) else _estimate_hot_key_splits(rows, key_hash)
    if not hot_splits:
        return rows.join(table, list(on), how)
    splits_by_key = map_from_arrays(
        lit(list(hot_splits)).cast("array<long>"), lit(list(hot_splits.values()))
    )
    num_splits = when(
        key_hash.isin(*hot_splits), element_at(splits_by_key, key_hash)
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_splits))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join a materialized table if its files are small enough; otherwise use ``salted_join``."""
    if is_small(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, spread_by=spread_by, how=how)


def prefilter(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Drop unmatched rows before a join, without a shuffle, if the materialized table is small enough to broadcast."""
    return (
        rows.join(broadcast(table.select(*on)), list(on), "left_semi")
        if is_small(table)
        else rows
    )


def filter_newer_records(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows of a materialized batch that are newer, by ``order``, than all target rows with the same key.

    ``replaces`` flags keys that already exist in ``target``. ``batch`` must have one row per key. Only the key and
    ordering columns of ``target`` are read, and for a small batch only the rows with matching keys are shuffled.
    """
    latest = (
        prefilter(target, batch.select(*keys), keys)
        .groupBy(*keys)
        .agg(F.max(struct(*order)).alias("_known"))
    )
    joined = batch.join(latest, list(keys), "left").withColumn(
        "replaces", isnotnull("_known")
    )
    return joined.filter(~col("replaces") | (struct(*order) > col("_known"))).drop(
        "_known"
    )


def _estimate_hot_key_splits(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate how many splits each hot key needs so that no split exceeds a quarter of a partition.

    Key frequencies come from a single-pass sketch. Estimation errors affect partition balance, never correctness.
    """
    top_keys = expr(
        f"approx_top_k(key, {HOT_KEY_CANDIDATES}, {10 * HOT_KEY_CANDIDATES})"
    )
    total_rows, key_counts = (
        rows.select(key_hash.alias("key")).agg(F.count("*"), top_keys).first()
    )
    rows_per_split = max(1, total_rows / (4 * get_shuffle_partitions(rows)))
    return {
        key: math.ceil(count / rows_per_split)
        for key, count in key_counts
        if count > rows_per_split
    }
