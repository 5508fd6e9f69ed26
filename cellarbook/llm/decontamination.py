"""Benchmark contamination detection using a Wu-Manber search for every word window of the benchmark items.

The corpus is searched map-side, without a shuffle. The benchmark is broadcast to the executors in size-bounded
shards, and each shard requires one pass over the corpus.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cellarbook.llm.batches import (
    expand_ranges,
    group_values_by_row,
    map_texts,
    broadcast_with_code,
    make_struct_array,
    text_bytes,
)
from cellarbook.llm.documents import (
    document_key,
    select_ids_and_texts,
    unique_column_name,
)
from cellarbook.llm.words import ALPHANUMERIC, Words
from cellarbook.llm.wu_manber import PatternTable
from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.sources.scratch import stage

# The search tables are about 15 times the size of the item texts.
SHARD_BYTES = 8 << 20

_FINDINGS_SCHEMA = "n_words LONG, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    share_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` positions and matched ``item_ids`` (sorted strings).

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document word is a hit if it falls within a matched window.

    Null texts and texts without words have no windows or hits. Long texts are never truncated. Items with a null ID
    produce hits but are not listed, and ``item_ids`` is deduplicated. Every document row is returned, even if its ID
    is null or duplicated. Other columns are ignored, and either table may be empty.
    """
    return _scan_documents(documents, benchmark, window_words, share_bytes).select(
        "key.doc_id", "found.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    share_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, with all columns unchanged."""
    hits = _scan_documents(documents, benchmark, window_words, share_bytes).filter(
        size("found.hit_words") > 0
    )
    key_col = unique_column_name(documents, "key")
    contaminated_keys = stage(hits.select(col("key").alias(key_col)))
    return documents.join(
        broadcast_if_small(contaminated_keys),
        document_key() == col(key_col),
        "left_anti",
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, share_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    texts = select_ids_and_texts(documents)
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    ).distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / share_bytes
        ),
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        index = _WindowIndex(
            shard["item_id"].combine_chunks(),
            shard["text"].combine_chunks(),
            window_words,
        )
        broadcast_index = broadcast_with_code(documents.sparkSession, index)
        shard_findings = map_texts(
            "text", lambda batch: broadcast_index.value.search(batch), _FINDINGS_SCHEMA
        )
        return texts.select(document_key().alias("key"), shard_findings.alias("found"))

    findings = search_shard(0)
    for shard_id in range(1, num_shards):
        hits = (
            stage(findings)
            .filter(size("found.hit_words") > 0)
            .dropDuplicates(["key"])
            .toDF("key", "earlier")
        )
        merged = struct(
            "found.n_words", _merge_findings("hit_words"), _merge_findings("item_ids")
        )
        findings = (
            search_shard(shard_id)
            .join(hits, "key", "left")
            .select("key", merged.alias("found"))
        )
    return findings


def _merge_findings(field: str) -> Column:
    current = col("found")[field]
    previous = col("earlier")[field]
    return coalesce(sort_array(array_union(current, previous)), current).alias(field)


class _WindowIndex:
    """Index of item windows. Uses one table per window length so that a short item doesn't reduce every shift."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.BinaryArray, window_words: int
    ) -> None:
        words = Words(texts, ALPHANUMERIC)
        self._vocabulary = words.vocabulary()
        self._item_ids = item_ids.drop_null().unique().sort()
        item_indices = (
            pc.index_in(item_ids, value_set=self._item_ids).fill_null(-1).to_numpy()
        )
        codes = words.codes(self._vocabulary)
        lengths = np.minimum(words.counts(), window_words)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            items, starts = expand_ranges(
                words.firsts[rows], words.firsts[rows + 1] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            items = item_indices[rows[items]]
            self._tables.append(
                (
                    PatternTable(patterns),
                    *_distinct_pairs(pattern_ids[items >= 0], items[items >= 0]),
                )
            )

    def search(self, texts: pa.BinaryArray) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        codes = words.codes(self._vocabulary)
        is_hit = np.zeros(len(codes), bool)
        match_rows = [np.zeros(0, np.int64)]
        match_items = [np.zeros(0, np.int64)]
        for table, posting_patterns, posting_items in self._tables:
            starts, pattern_ids = table.search(codes)
            rows = words.text_of(starts)
            in_bounds = starts + table.length <= words.firsts[rows + 1]
            is_hit[starts[in_bounds, None] + np.arange(table.length)] = True
            rows, pattern_ids = _distinct_pairs(rows[in_bounds], pattern_ids[in_bounds])
            bounds = (
                np.searchsorted(posting_patterns, pattern_ids, side)
                for side in ("left", "right")
            )
            match_indices, posting_indices = expand_ranges(*bounds)
            match_rows.append(rows[match_indices])
            match_items.append(posting_items[posting_indices])

        item_rows, item_indices = _distinct_pairs(
            np.concatenate(match_rows), np.concatenate(match_items)
        )
        positions = np.flatnonzero(is_hit)
        hit_rows = words.text_of(positions)
        return make_struct_array(
            n_words=words.counts(),
            hit_words=group_values_by_row(
                hit_rows,
                len(texts),
                (positions - words.firsts[hit_rows]).astype(np.int32),
            ),
            item_ids=group_values_by_row(
                item_rows, len(texts), self._item_ids.take(item_indices)
            ),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
