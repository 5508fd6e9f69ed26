"""Helpers for document tables, which must have an integer ``doc_id`` column and a ``text`` column.

Both are nullable and may contain duplicates. Additional columns may have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from cellarbook.operators.sizing import (
    set_default_arrow_batch_size,
    repartition_if_small,
)
from cellarbook.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory without enforcing a schema."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (null becomes empty), partitioned so that Python UDFs use all cores."""
    set_default_arrow_batch_size(documents.sparkSession)
    return repartition_if_small(documents).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def document_key() -> Column:
    """Build a join key that is stable across reads. Only rows with the same ID and text share a key."""
    # Cast to the exact type of a stored key. Otherwise joining the two would add an implicit cast and another shuffle.
    return struct("doc_id", xxhash64(coalesce("text", lit("")))).cast(
        "STRUCT<doc_id: LONG, text_hash: LONG>"
    )


def unique_column_name(documents: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in documents.columns}
    while name in existing_names:
        name += "_"
    return name
