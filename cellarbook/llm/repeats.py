"""Remove all occurrences of duplicate substrings using a distributed sparse suffix array.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the position with the lowest hash in its
first two thirds. The anchor depends only on the window, so identical windows have the same anchor offset, and only
suffixes that start at anchors need sorting: about one in 67 for 200-byte windows. A *piece* is the text spanned by
consecutive windows that share an anchor, and its *bucket* is a hash of the bytes that all such windows must cover.

1. Count the pieces per bucket without shuffling any text. A piece in a singleton bucket has no duplicates.
2. Merge duplicate pieces in oversized buckets. Split buckets that are still oversized until each fits in a task.
3. Within each task, order the pieces with deep-shallow sorting, once by the suffix at the anchor and once by the
   reversed text before it. Two windows are equal if and only if their pieces have a long enough common prefix in both
   directions.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes. Each step reports *unique* content,
which by definition has a single location, so no step joins on a passage shared by many documents.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cellarbook.llm.batches import (
    byte_lengths,
    flat_map_rows,
    map_buckets,
    lengths_to_offsets,
    text_bytes,
)
from cellarbook.llm.documents import document_key, select_ids_and_texts
from cellarbook.llm.suffix_sorting import sort_suffixes
from cellarbook.operators.joins import lookup
from cellarbook.sources.scratch import releasing_shuffles, stage

# Number of ways an oversized bucket is split in each round.
FAN_OUT = 6
# Long texts are scanned for anchors in chunks of this many windows.
WINDOWS_AT_ONCE = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Piece(NamedTuple):
    """A run of ``copies`` occurrences of ``piece``, covering the windows that start in ``[first, stop)``."""

    first: int
    stop: int
    copies: int
    anchor: int
    bucket: int
    piece: bytes


@dataclass(frozen=True)
class Windows:
    length: int

    @property
    def reach(self) -> int:
        """Number of possible anchor offsets within a window."""
        return max(1, 2 * self.length // 3)

    @property
    def core(self) -> int:
        """Number of bytes, starting at the anchor, that every window is guaranteed to cover."""
        return self.length - self.reach + 1

    def pieces(self, text: bytes) -> Iterator[Piece]:
        """Yield the text's pieces, run-length encoding the consecutive duplicates that periodic text produces."""
        core, overlap = self.core, self.length - 1
        slices = (
            (anchor - start, text[start : stop + overlap])
            for start, stop, anchor in self.anchors(text)
        )
        start = 0
        for (anchor, piece), run in itertools.groupby(slices):
            copies = sum(1 for _ in run)
            stop = start + copies * (len(piece) - overlap)
            yield Piece(
                start,
                stop,
                copies,
                anchor,
                xxh3_64_intdigest(piece[anchor : anchor + core]) >> 1,
                piece,
            )
            start = stop

    def anchors(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, position)`` for each anchor, whose windows start in ``[start, stop)``."""
        n_windows = len(text) - self.length + 1
        for base in range(0, n_windows, WINDOWS_AT_ONCE):
            chunk_size = min(WINDOWS_AT_ONCE, n_windows - base)
            n_positions = chunk_size + self.reach - 1
            ngrams = np.ndarray(
                n_positions,
                "<u8",
                text[base : base + n_positions + 7].ljust(n_positions + 7),
                strides=1,
            )
            hashes = (ngrams << 8 * max(0, 8 - self.core)) * _HASH_MULTIPLIER
            minimizers = hashes & ~_POSITION_MASK | np.arange(
                base, base + n_positions, dtype=np.uint64
            )
            span = 1
            while span < self.reach:
                step = min(span, self.reach - span)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                span = span + step
            run_ends = np.append(
                np.flatnonzero(minimizers[1:] != minimizers[:-1]), chunk_size - 1
            )
            stops = (run_ends + (base + 1)).tolist()
            yield from zip(
                [base, *stops], stops, (minimizers[run_ends] & _POSITION_MASK).tolist()
            )


def remove_repeats(
    documents: DataFrame, *, min_bytes: int = 200, bucket_limit: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never span
    documents. For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``(start, end)`` and the
    ``kept`` bytes, which may begin or end mid-character. ``bucket_limit`` caps the number of pieces per bucket and does
    not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate rows count as
    separate occurrences. Ids may be null or non-unique, texts may be of any length, other columns are ignored, and
    empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    windows = Windows(min_bytes)
    texts = select_ids_and_texts(documents).select(
        document_key().alias("key"), text_bytes("text").alias("text")
    )
    with releasing_shuffles(documents.sparkSession):
        pieces = stage(_find_candidate_pieces(texts, windows))
        candidates = pieces.select("key", "first", "stop")
        buckets = _split_oversized_buckets(pieces.drop("stop"), windows, bucket_limit)
        unique = map_buckets(
            buckets, partial(_find_unique_windows, windows), candidates.schema
        )
        ranges = candidates.withColumn("unique", lit(False)).union(
            unique.withColumn("unique", lit(True))
        )
        boundaries = stage(
            ranges.groupBy("key").agg(_collect_range_boundaries().alias("ends"))
        )
    return flat_map_rows(
        texts.join(boundaries, "key", "left").select("key.doc_id", "text", "ends"),
        partial(_remove_ranges, windows),
        "n_bytes LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>, kept BINARY",
    )


def _find_candidate_pieces(texts: DataFrame, windows: Windows) -> DataFrame:
    def extract_buckets(text: bytes) -> Iterator[tuple]:
        return ((piece.first, piece.bucket) for piece in windows.pieces(text))

    def extract_candidates(
        text: bytes, singleton_starts: list[int] | None
    ) -> Iterator[Piece]:
        excluded = set(singleton_starts or ())
        return (
            piece
            for piece in windows.pieces(text)
            if piece.copies > 1 or piece.first not in excluded
        )

    by_bucket = flat_map_rows(texts, extract_buckets, "first INT, bucket LONG").groupBy(
        "bucket"
    )
    singletons = by_bucket.agg(
        count("*").alias("pieces"), *_single_location_aggregates()
    ).filter(col("pieces") == 1)
    joined = texts.join(
        singletons.groupBy("key").agg(collect_list("first")), "key", "left"
    )
    return flat_map_rows(
        joined,
        extract_candidates,
        "first INT, stop INT, copies LONG, anchor INT, bucket LONG, piece BINARY",
    )


def _single_location_aggregates() -> list[Column]:
    """Return aggregates for the location of a single-piece group. Numeric columns keep the aggregation hash-based."""
    key = struct(
        F.min("key.doc_id").alias("doc_id"), F.min("key.text_hash").alias("text_hash")
    )
    return [key.alias("key"), F.min("first").alias("first")]


def _split_oversized_buckets(
    pieces: DataFrame, windows: Windows, limit: int
) -> DataFrame:
    """Rebucket windows so that no bucket exceeds ``limit`` pieces. Identical windows still share a bucket."""
    within_limit = []
    for reduce_buckets in _bucket_reduction_steps(windows):
        oversized = stage(
            pieces.groupBy("bucket")
            .count()
            .filter(col("count") > limit)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        join_oversized = partial(
            lookup, pieces, oversized, ["bucket"], spread_by=["key", "first"]
        )
        within_limit.append(join_oversized(how="left_anti"))
        pieces = stage(reduce_buckets(join_oversized(how="left_semi")))
    return reduce(DataFrame.unionByName, within_limit, pieces)


def _bucket_reduction_steps(
    windows: Windows,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield the steps that shrink buckets. Deduplication runs first so that each distinct piece is split only once."""
    yield _merge_duplicate_pieces
    offsets_per_piece = windows.reach
    while offsets_per_piece > 1:
        offsets_per_piece = math.ceil(offsets_per_piece / FAN_OUT)
        yield partial(_cut_finer, windows=windows, offsets_per_piece=offsets_per_piece)


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces into one row. A duplicated piece has no unique window, so its location is irrelevant."""
    return pieces.groupBy("bucket", "anchor", "piece").agg(
        F.sum("copies").alias("copies"), *_single_location_aggregates()
    )


def _cut_finer(
    pieces: DataFrame, windows: Windows, offsets_per_piece: int
) -> DataFrame:
    """Split pieces by the anchor's offset within their windows, then merge any resulting duplicates.

    The fewer offsets a piece represents, the more bytes its windows have in common and the more selective its bucket
    key is. With one offset, a piece is a single window and gets its own bucket.
    """
    anchor, band = col("anchor"), col("band")
    min_offset = anchor - (F.length("piece") - windows.length)
    bands = sequence(
        *((offset / offsets_per_piece).cast("int") for offset in (min_offset, anchor))
    )
    band_start = band * offsets_per_piece
    band_end = least(band_start + offsets_per_piece, lit(windows.reach)) - 1
    low = greatest(band_start, min_offset)
    high = least(band_end, anchor)
    common_bytes = substring(
        "piece", anchor - band_start + 1, windows.length - (band_end - band_start)
    )
    split_pieces = pieces.withColumn("band", explode(bands)).select(
        "key",
        "copies",
        (col("first") + anchor - high).alias("first"),
        high.alias("anchor"),
        xxhash64(common_bytes, band_start, band_end).alias("bucket"),
        substring("piece", anchor - high + 1, windows.length + high - low).alias(
            "piece"
        ),
    )
    return _merge_duplicate_pieces(split_pieces)


def _find_unique_windows(windows: Windows, pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Return the start position ranges of windows that occur exactly once. The batch must hold complete buckets."""
    data = b"".join(pieces["piece"].to_pylist())
    offsets = lengths_to_offsets(byte_lengths(pieces["piece"]))
    anchor_offsets = pieces["anchor"].to_numpy()
    starts = offsets[:-1]
    anchors = offsets[:-1] + anchor_offsets
    stops = offsets[1:]
    forward_order, forward_lcp = sort_suffixes(data, anchors, stops)
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - starts
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    is_unique = np.zeros((len(pieces), windows.reach + 1), bool)
    for offset in range(windows.reach):
        eligible_rows = np.flatnonzero(
            (anchor_offsets >= offset) & (stops - anchors >= windows.length - offset)
        )
        suffix_ids = np.cumsum(forward_lcp < windows.length - offset)[
            forward_rank[eligible_rows]
        ]
        prefix_ids = np.cumsum(backward_lcp < offset)[backward_rank[eligible_rows]]
        _, window_ids, counts = np.unique(
            suffix_ids << 32 | prefix_ids, return_inverse=True, return_counts=True
        )
        unique_rows = eligible_rows[counts[window_ids] == 1]
        is_unique[unique_rows, anchor_offsets[unique_rows] - offset] = True
    is_unique[pieces["copies"].to_numpy() > 1] = False

    rows, boundaries = np.nonzero(np.diff(is_unique, axis=1, prepend=False))
    positions = (pieces["first"].to_numpy()[rows] + boundaries).astype(np.int32)
    return pa.record_batch(
        {
            "key": pieces["key"].take(rows[::2]),
            "first": positions[::2],
            "stop": positions[1::2],
        }
    )


def _collect_range_boundaries() -> Column:
    """Collect the sorted boundaries of a document's candidate ranges and of the unique ranges within them.

    Each boundary toggles between duplicate and unique. ``collect_set`` avoids counting a duplicate row's ranges twice.
    """
    ranges = collect_set(struct("first", "stop", "unique"))
    return sort_array(concat(ranges["first"], ranges["stop"]))


def _remove_ranges(
    windows: Windows, text: bytes, ends: list[int] | None
) -> Iterator[tuple]:
    removed, ends = [], ends or []
    for first, stop in zip(ends[::2], ends[1::2]):
        if first < stop:
            start = removed.pop()[0] if removed and first <= removed[-1][1] else first
            removed.append((start, stop + windows.length - 1))
    retained_spans = zip(
        [0, *(end for _, end in removed)], [*(start for start, _ in removed), len(text)]
    )
    yield len(text), removed, b"".join(text[start:end] for start, end in retained_spans)
