"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Vectorized code needs tens of bytes of memory per byte of text, so text is processed in chunks of this size.
CHUNK_BYTES = 1 << 20
ROWS_PER_BATCH = 10_000


def text_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_values_by_row(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by row index. ``row_indices`` must be sorted in ascending order."""
    return make_list_array(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def map_texts(
    text: Column | str, compute: Callable[[pa.BinaryArray], pa.Array], result_type: str
) -> Column:
    """Map each text to one value with an Arrow UDF. ``compute`` receives whole UTF-8 texts, with null as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(texts[chunk])
                for chunk in bounded_slices(byte_lengths(texts), CHUNK_BYTES)
            ]
        )

    return arrow_udf(process_batch, result_type)(text_bytes(text))


def flat_map_rows(
    frame: DataFrame, expand: Callable[..., Iterable[tuple]], columns_ddl: str
) -> DataFrame:
    """Call ``expand`` on all but the first column of each row, and emit each result prefixed with the first column."""
    schema = StructType([frame.schema[0], *StructType.fromDDL(columns_ddl)])
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in schema[1:]]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_args = (
                [value.as_py() for value in row] for row in zip(*batch.columns[1:])
            )
            output_rows = (
                (index, *values)
                for index, row in enumerate(row_args)
                for values in expand(*row)
            )
            for rows in itertools.batched(output_rows, ROWS_PER_BATCH):
                indices, *values = zip(*rows)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(indices)),
                        *map(pa.array, values, types),
                    ],
                    names,
                )

    return frame.mapInArrow(process_partition, schema)


def map_buckets(
    frame: DataFrame,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Repartition by the integer ``bucket`` column and apply ``compute`` to batches of complete buckets.

    The caller must bound the bucket size. Partitions may be of any size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            buckets = rows["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [rows[last_bucket_start:]]
            if last_bucket_start:
                yield compute(rows[:last_bucket_start])
        yield from map(compute, pending)

    return (
        frame.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, schema)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledValue(cloudpickle.dumps(value)))


class _PickledValue:
    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
