"""Near-duplicate detection with SimHash, using a range join on per-segment popcounts of the fingerprints.

Each fingerprint is embedded as a point with one coordinate per segment: that segment's popcount. Flipping a bit changes
one coordinate by one, so the Manhattan distance of two points is a lower bound on their fingerprints' Hamming distance.

The axes are split into ``g`` groups. Points within distance ``d`` differ in at most ``d`` groups, so they share a unit
cell in at least one of the grids spanned by ``g - d`` groups. Within a cell, tasks filter candidate pairs by Manhattan
distance, verify the Hamming distance, and emit only a spanning forest of the matches. There are no false negatives.
"""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from cellarbook.llm.batches import (
    expand_ranges,
    map_buckets,
    map_texts,
    lengths_to_offsets,
    sum_segments,
)
from cellarbook.llm.documents import (
    document_key,
    select_ids_and_texts,
    unique_column_name,
)
from cellarbook.llm.words import NON_SPACE, Words
from cellarbook.operators.components import connected_components
from cellarbook.operators.joins import lookup
from cellarbook.operators.sizing import repartition_if_small
from cellarbook.sources.scratch import stage

BITS = 64
HASH_SEED = 42
# Popcounts of short segments preserve most of a fingerprint's information, which keeps the cells small.
SEGMENT_BITS = 2
AXES = BITS // SEGMENT_BITS
_LOW_BITS_MASK = 0x5555555555555555

# Grids are refined while the expected number of points per cell exceeds this, up to MAX_GRIDS grids.
EXPECTED_CELL_POINTS = 128
MAX_GRIDS = 128


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a signed long: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    weighted by its frequency. A shorter text forms a single shingle; a blank or null text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "LONG")


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match within Hamming distance ``max_distance``. Null and blank texts have fingerprint 0 and match like
    any other; texts are never truncated. Every row is returned, including duplicates. ``component_id`` is null only
    if all ids in the group are null. Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_representatives(documents, shingle_words, max_distance)
    return assignments.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row from each of the ``near_duplicate_groups``: the one with the smallest id.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(documents, "key")
    representative_col = unique_column_name(documents, "leader")
    assignments = _assign_representatives(documents, shingle_words, max_distance)
    duplicates = (
        assignments.filter(col("key") != col("leader"))
        .select("key", "leader")
        .distinct()
        .toDF(key_col, representative_col)
    )
    distinct_docs = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    # Spark would push an anti join below dropDuplicates, but deduplication has to happen before the shuffle.
    return (
        distinct_docs.join(duplicates, key_col, "left")
        .filter(isnull(representative_col))
        .drop(key_col, representative_col)
    )


def link_fingerprints(
    points: DataFrame, max_distance: int, *, tile_points: int = 1000
) -> DataFrame:
    """Return edges that give the same connected components as the full set of matching fingerprint pairs.

    ``points`` is a materialized table of distinct ``fingerprint`` values. A cell with more than ``tile_points``
    points is split into blocks, and each pair of blocks forms a tile that is searched independently, which spreads
    a dense cluster across tasks.
    """
    if not 0 <= max_distance < AXES - 1:
        raise ValueError(f"max_distance must be from 0 to {AXES - 2}")
    masks = array(
        *(lit(mask).cast("long") for mask in _grid_masks(points.count(), max_distance))
    )
    embedded = repartition_if_small(points).select(
        "fingerprint", _embed(col("fingerprint")).alias("point")
    )
    cells = embedded.withColumn("mask", explode(masks))
    cells = cells.select(
        "fingerprint",
        xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell"),
    )

    skewed_counts = cells.groupBy("cell").count().filter(col("count") > tile_points)
    skewed_cells = stage(
        skewed_counts.select(
            "cell", ceil(2 * col("count") / tile_points).alias("blocks")
        )
    )
    n_blocks = coalesce("blocks", lit(1))
    other_block = col("other")
    block = pmod(xxhash64("fingerprint"), n_blocks)
    tiles = (
        lookup(cells, skewed_cells, ["cell"], spread_by=["fingerprint"], how="left")
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .filter((n_blocks == 1) | (block != other_block))
        .select(
            "fingerprint",
            xxhash64(
                "cell", least(block, other_block), greatest(block, other_block)
            ).alias("bucket"),
        )
    )
    return map_buckets(
        tiles,
        partial(_find_spanning_edges, max_distance),
        StructType.fromDDL("one LONG, other LONG"),
    )


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, plus the key of its group's representative as ``leader``.

    The first aggregation collapses identical fingerprints into one point. Singleton groups are excluded from the
    representative lookup tables.
    """
    keyed = select_ids_and_texts(documents).select(
        document_key(), simhash("text", shingle_words)
    )
    fingerprints = stage(keyed.toDF("key", "fingerprint"))
    min_key = F.min(struct(isnull("key.doc_id").alias("nameless"), "key")).alias(
        "senior"
    )
    points = stage(
        fingerprints.groupBy("fingerprint").agg(min_key, count("*").alias("copies"))
    )

    non_root_nodes = connected_components(link_fingerprints(points, max_distance)).toDF(
        "fingerprint", "component"
    )
    connected_nodes = non_root_nodes.union(
        non_root_nodes.select("component", "component").distinct()
    )
    component = coalesce("component", when(col("copies") > 1, col("fingerprint")))
    members = stage(
        points.join(connected_nodes, "fingerprint", "left")
        .withColumn("component", component)
        .dropna()
    )
    representatives = stage(
        members.groupBy("component").agg(F.min("senior")["key"].alias("leader"))
    )
    representative_lookup = stage(
        lookup(
            members, representatives, ["component"], spread_by=["fingerprint"]
        ).select("fingerprint", "leader")
    )
    assignments = lookup(
        fingerprints,
        representative_lookup,
        ["fingerprint"],
        spread_by=["key"],
        how="left",
    )
    return assignments.withColumn("leader", coalesce("leader", "key"))


def _compute_fingerprints(shingle_words: int, texts: pa.BinaryArray) -> pa.Array:
    words = Words(texts, NON_SPACE)
    shingle_counts = np.maximum(
        words.counts() - shingle_words + 1, np.minimum(words.counts(), 1)
    )
    text_indices, first_words = expand_ranges(
        words.firsts[:-1], words.firsts[:-1] + shingle_counts
    )
    starts = words.offsets[first_words]
    stops = words.offsets[
        np.minimum(first_words + shingle_words, words.firsts[text_indices + 1])
    ]
    data = words.data.tobytes()
    spans = zip(memoryview(starts), memoryview(stops - 1))
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:stop], HASH_SEED) for start, stop in spans),
        "<u8",
        len(starts),
    )

    offsets = lengths_to_offsets(shingle_counts)
    majority_bits = []
    for byte in np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T):
        majority_bits += [
            sum_segments(byte >> bit & 1, offsets, np.uint32) > shingle_counts // 2
            for bit in range(8)
        ]
    return pa.array(
        np.packbits(np.column_stack(majority_bits), bitorder="little").view("<i8")
    )


def _embed(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its popcount in unary: 00, 01 or 11.

    The Manhattan distance between two points is then the Hamming distance between their encodings.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftright(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting the axes that span that grid."""
    collision_probability = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
    n_groups = max_distance + 2
    while (
        n_points
        * collision_probability ** (AXES * (n_groups - max_distance) / n_groups)
        > EXPECTED_CELL_POINTS
        and n_groups < AXES
        and math.comb(n_groups + 1, max_distance) <= MAX_GRIDS
    ):
        n_groups += 1
    group_masks = [
        sum(1 << bit for bit in range(BITS) if bit // SEGMENT_BITS % n_groups == group)
        for group in range(n_groups)
    ]
    grid_masks = [
        sum(subset)
        for subset in itertools.combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(max_distance: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of each tile's matches, comparing rows at increasing offsets in all tiles at once."""
    buckets = tiles["bucket"].to_numpy()
    fingerprints = tiles["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    low = bits & _LOW_BITS_MASK
    high = bits >> 1 & _LOW_BITS_MASK
    points = low | high | (low & high) << 1
    rows = np.arange(len(tiles))
    roots = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(buckets, buckets, side="right") - rows - 1
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        _union_sets(roots, matches, matches + offset)
    is_non_root = roots != np.arange(len(tiles))
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so that ``roots`` maps every row to the smallest row in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
