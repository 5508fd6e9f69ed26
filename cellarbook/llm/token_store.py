"""Binary storage for a tokenized corpus, with random access to any token.

Each task writes one ``.dac`` file, a sequence of segments that hold whole documents. A segment is a document index,
``(doc_id: i64, has_id: u8, n_tokens: u32)``, followed by the token ids as directly addressable codes. The Parquet
manifest ``segments`` lists the segments in corpus order. Every task attempt writes to a unique file name, and only
files from committed attempts are listed, so executor loss and task retries are safe.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from cellarbook.llm import addressable_codes
from cellarbook.llm.batches import (
    bounded_slices,
    byte_lengths,
    lengths_to_offsets,
    broadcast_with_code,
    text_bytes,
)
from cellarbook.llm.tokenizing import Encoder
from cellarbook.operators.ranking import aggregate_preceding
from cellarbook.operators.sizing import (
    set_default_arrow_batch_size,
    get_shuffle_partitions,
)
from cellarbook.sources import filesystem
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import Store

SEGMENT_TEXT_BYTES = 4 << 20
TOKENS_PER_READ = 1 << 18

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "part INT, file STRING, offset LONG, n_documents LONG, n_tokens LONG, n_bytes LONG"
)


class TokenStore:
    """Token files stored at ``location``, which must be accessible to PyArrow. Defaults to scratch storage."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self._spark = spark
        self._store = Store(spark, location)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        segment_bytes: int = SEGMENT_TEXT_BYTES,
    ) -> None:
        """Overwrite the store with each full text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

        A null or empty text produces only ``end_id``. Null ids sort first, ties on id are broken by a hash of the
        text, and duplicate rows are preserved. A segment may exceed ``segment_bytes`` to fit a very long text.
        Other columns are ignored, and empty input produces an empty store.
        """
        set_default_arrow_batch_size(self._spark)
        encoder = broadcast_with_code(self._spark, Encoder(tokenizer_path))
        texts = documents.select(
            col("doc_id").cast("long"), text_bytes("text").alias("text")
        )
        sort_keys = [col("doc_id"), xxhash64("text")]
        sorted_texts = texts.repartitionByRange(
            get_shuffle_partitions(texts), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        with self._store.commit() as commit:
            tokens_uri = filesystem.to_arrow_uri(self._spark, commit.path("tokens"))
            commit.facts["tokens"] = filesystem.join(commit.run, "tokens")
            manifest = sorted_texts.mapInArrow(
                lambda batches: _write_file(
                    _encode_segments(batches, encoder.value, end_id, segment_bytes),
                    tokens_uri,
                ),
                _MANIFEST_SCHEMA,
            )
            manifest_with_starts = aggregate_preceding(
                stage(manifest),
                "start",
                F.sum,
                col("n_tokens"),
                keys=[],
                order=["offset"],
                chunk=col("part"),
            )
            commit.write("segments", manifest_with_starts.fillna({"start": 0}))

    def segments(self) -> DataFrame:
        """Return one row per segment: ``file``, ``offset``, ``n_bytes``, ``n_documents``, ``n_tokens``, ``start``."""
        return self._store.read("segments")

    def documents(self) -> DataFrame:
        """Read all documents: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed as little-endian u32)."""
        tokens_uri = self._folder()
        segments = self.segments()
        repartitioned = segments.repartition(
            get_shuffle_partitions(segments), "file", "offset"
        )
        return repartitioned.mapInArrow(
            lambda batches: _read_documents(batches, tokens_uri),
            "doc_id LONG, start LONG, n_tokens LONG, ids BINARY",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each corpus ``position``. Null and out-of-range positions are dropped."""
        tokens_uri = self._folder()
        position = col("position")
        first = col("start")
        last = col("start") + col("n_tokens") - 1
        bin_shift = TOKENS_PER_READ.bit_length()
        segment_bins = sequence(
            shiftright(first, bin_shift), shiftright(last, bin_shift)
        )
        binned_positions = positions.select(position.cast("long")).withColumn(
            "stretch", shiftright(position, bin_shift)
        )
        candidates = binned_positions.join(
            self.segments().withColumn("stretch", explode(segment_bins)), "stretch"
        )
        sorted_positions = candidates.filter(
            position.between(first, last)
        ).sortWithinPartitions("position")
        return sorted_positions.mapInArrow(
            lambda batches: _read_tokens(batches, tokens_uri),
            "position LONG, token_id LONG",
        )

    def _folder(self) -> str:
        relative_path = self._store.facts().get("tokens")
        if relative_path is None:
            raise FileNotFoundError(
                f"No tokens have been written to {self._store.location}"
            )
        return filesystem.to_arrow_uri(
            self._spark, filesystem.join(self._store.location, relative_path)
        )


def _encode_segments(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, segment_bytes: int
) -> Iterator[tuple[np.ndarray, bytes]]:
    for batch in batches:
        for rows in bounded_slices(byte_lengths(batch["text"]), segment_bytes):
            doc_ids = batch["doc_id"][rows]
            encoded = encoder.encode(batch["text"][rows])
            offsets = encoded.offsets.to_numpy()
            doc_index = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
            doc_index["doc_id"], doc_index["has_id"] = (
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
            )
            doc_index["n_tokens"] = np.diff(offsets) + 1
            yield doc_index, addressable_codes.encode(
                np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            )


def _write_file(
    segments: Iterator[tuple[np.ndarray, bytes]], tokens_uri: str
) -> Iterator[pa.RecordBatch]:
    if (first_segment := next(segments, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex[:12]}.dac"
    file_system, path = FileSystem.from_uri(tokens_uri)
    file_system.create_dir(path)
    manifest_rows = []
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for doc_index, codes in itertools.chain([first_segment], segments):
            location = {
                "part": np.int32(partition_id),
                "file": file_name,
                "offset": file.tell(),
            }
            counts = {
                "n_documents": len(doc_index),
                "n_tokens": int(doc_index["n_tokens"].sum()),
            }
            manifest_rows.append(
                location | counts | {"n_bytes": file.write(doc_index.tobytes() + codes)}
            )
    yield pa.RecordBatch.from_pylist(manifest_rows)


def _read_documents(
    batches: Iterator[pa.RecordBatch], tokens_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(tokens_uri)
    for segment in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with file_system.open_input_file(f"{path}/{segment['file']}") as file:
            index_bytes = segment["n_documents"] * _DOCUMENT_DTYPE.itemsize
            doc_index, reader = np.frombuffer(
                file.read_at(index_bytes, segment["offset"]), _DOCUMENT_DTYPE
            ), _open_segment_reader(file, segment)
            starts = lengths_to_offsets(doc_index["n_tokens"])
            for rows in bounded_slices(doc_index["n_tokens"], TOKENS_PER_READ):
                offsets = lengths_to_offsets(doc_index["n_tokens"][rows])
                ids = reader.read(int(starts[rows.start]), int(offsets[-1]))
                buffers = [
                    None,
                    pa.py_buffer(ids.itemsize * offsets),
                    pa.py_buffer(ids),
                ]
                columns = {
                    "doc_id": pa.array(
                        doc_index["doc_id"][rows].copy(),
                        mask=~doc_index["has_id"][rows],
                    ),
                    "start": segment["start"] + starts[rows],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(offsets) - 1, buffers
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(columns)


def _read_tokens(
    batches: Iterator[pa.RecordBatch], tokens_uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(tokens_uri)
    for batch in batches:
        ids = []
        for start, group in itertools.groupby(
            batch.to_pylist(), lambda row: row["start"]
        ):
            rows = list(group)
            with file_system.open_input_file(f"{path}/{rows[0]['file']}") as file:
                reader = _open_segment_reader(file, rows[0])
                ids += [int(reader.read(row["position"] - start, 1)[0]) for row in rows]
        yield pa.record_batch(
            {"position": batch["position"], "token_id": pa.array(ids, pa.int64())}
        )


def _open_segment_reader(
    file: pa.NativeFile, segment: dict
) -> addressable_codes.Reader:
    return addressable_codes.Reader(
        file.read_at,
        segment["offset"] + segment["n_documents"] * _DOCUMENT_DTYPE.itemsize,
    )
