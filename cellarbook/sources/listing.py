"""File listings as DataFrames, including the empty files that Spark's built-in file sources skip."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_millis

from cellarbook.functions.dates import to_utc_timestamp_ntz
from cellarbook.sources import filesystem

_FILES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``file_path``, ``modified_at`` and ``size_bytes`` without opening it.

    Top-level entries are distributed across tasks. As in Spark, names starting with ``.`` or ``_`` are skipped.
    """
    folder_uri = filesystem.to_arrow_uri(spark, folder)

    def fetch_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)

        def list_leaf_files(entry: FileInfo) -> list[FileInfo]:
            selector = FileSelector(entry.path, allow_not_found=True, recursive=True)
            return (
                [entry]
                if entry.is_file
                else [info for info in fs.get_file_info(selector) if info.is_file]
            )

        for batch in batches:
            entries = fs.get_file_info(
                [f"{root}/{name}" for name in batch["name"].to_pylist()]
            )
            for files in itertools.batched(
                itertools.chain.from_iterable(map(list_leaf_files, entries)),
                _FILES_PER_BATCH,
            ):
                rows = (
                    (
                        file.path.removeprefix(root),
                        file.mtime_ns // 1_000_000,
                        file.size,
                    )
                    for file in files
                )
                yield pa.record_batch(
                    list(map(list, zip(*rows))), ["below", "millis", "size_bytes"]
                )

    names = spark.createDataFrame(
        pa.table({"name": pa.array(filesystem.list_names(spark, folder), pa.string())})
    )
    file_metadata = names.mapInArrow(
        fetch_file_metadata, "below STRING, millis LONG, size_bytes LONG"
    )
    return file_metadata.filter(~col("below").rlike("/[._]")).select(
        concat(lit(filesystem.qualify_path(spark, folder)), "below").alias("file_path"),
        to_utc_timestamp_ntz(timestamp_millis("millis")).alias("modified_at"),
        "size_bytes",
    )
