"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

The counts are the product of the sparse basket-by-item matrix with itself. It is computed in stripes, similar
to Li et al., "PFP: Parallel FP-Growth for Query Recommendation" (2008): items are hash-partitioned into stripes
of bounded load, and a basket is shuffled once to each stripe that contains one of its items. Each task counts
co-occurrences in NumPy and returns only the frequent pairs, so a basket's pairs are never exploded into rows.

* Large baskets are split into blocks of bounded size. Each block, and each pair of blocks, forms a tile that
  is treated as a basket, so row size does not grow with basket size. A small basket is a single tile.
* A hot item, whose load exceeds the stripe limit, is counted in the stripes of the items it occurs with. Pairs
  of two hot items are counted per subset of the tiles, and the partial counts are summed afterwards.
* A pair that shares ``n`` baskets still shares one after the ``n - 1`` largest are excluded. These oversized
  baskets (``giants``) are never sent to stripes. Each is one bit in a per-item bitmask, so its cost is linear.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cellarbook.operators.joins import lookup
from cellarbook.operators.sizing import get_shuffle_partitions
from cellarbook.sources.scratch import checkpoint, stage

# Serialize this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An item's load is the total size of its baskets. Counting a stripe with this load takes about 200 MB.
STRIPE_LOAD = 8_000_000

BLOCK_ITEMS = 1000

# The bitmask of oversized baskets must fit in a signed byte.
_MAX_OVERSIZED_BASKETS = 7

# Two item ids, and the number of regular and oversized baskets that contain both.
_STRIPE_COUNTS_SCHEMA = "one LONG, other LONG, ordinary LONG, giants LONG"


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    stripe_load: int = STRIPE_LOAD,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's basket count; ``baskets_a`` and ``baskets_b`` are the per-item counts. ``basket_items``
    has ``basket`` and ``item`` columns and may contain duplicates. It is read twice, so it should be materialized.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    contents = _deduplicate_basket_items(
        basket_items, min(min_baskets - 1, _MAX_OVERSIZED_BASKETS), block_items
    )
    items = stage(
        contents.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.sum("size").alias("load"),
            bit_or("giant").alias("giants"),
        )
        .filter(col("baskets") >= min_baskets)
        .withColumn("id", monotonically_increasing_id())
    )
    pairs = checkpoint(
        _parcels(contents, items, stripe_load)
        .groupBy("stripe")
        .applyInArrow(
            lambda stripe: _count_stripe(stripe, min_baskets), _STRIPE_COUNTS_SCHEMA
        )
        .groupBy("one", "other")
        .agg((F.sum("ordinary") + F.max("giants")).alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    item_lookup = items.select("id", struct("item", "baskets"))
    pairs = lookup(pairs, item_lookup.toDF("one", "this"), ["one"], spread_by=["other"])
    pairs = lookup(
        pairs, item_lookup.toDF("other", "that"), ["other"], spread_by=["one"]
    )
    a = least("this", "that")
    b = greatest("this", "that")
    ordered_pairs = pairs.select(
        a["item"], b["item"], "baskets", a["baskets"], b["baskets"]
    )
    return ordered_pairs.toDF("item_a", "item_b", "baskets", "baskets_a", "baskets_b")


def _deduplicate_basket_items(
    basket_items: DataFrame, num_oversized: int, block_items: int
) -> DataFrame:
    """Return each basket's distinct items with their ``block``, plus its number of ``blocks`` and approximate ``size``.

    An oversized basket has its bit set in ``giant`` and a size of 1.
    """
    sizes = stage(basket_items.groupBy("basket").count())
    largest_first = [desc("count"), "basket"]
    oversized_bit = (
        F.pow(2, row_number().over(Window.orderBy(*largest_first)) - 1)
        .cast("byte")
        .alias("giant")
    )
    largest = (
        sizes.orderBy(*largest_first)
        .limit(num_oversized)
        .select("basket", oversized_bit)
    )
    stats = sizes.join(broadcast(largest), "basket", "left").withColumn(
        "blocks", ceil(col("count") / block_items)
    )
    large_baskets = stage(stats.filter(isnotnull("giant") | (col("blocks") > 1)))
    blocks = checkpoint(
        lookup(basket_items, large_baskets, ["basket"], spread_by=["item"], how="left")
        .fillna({"giant": 0, "blocks": 1})
        .groupBy(
            "basket", "giant", "blocks", pmod(xxhash64("item"), "blocks").alias("block")
        )
        .agg(collect_set("item").alias("items"))
    )
    size = when(col("giant") > 0, 1).otherwise(
        F.size("items") * (2 * col("blocks") - 1)
    )
    return (
        blocks.withColumn("size", size)
        .withColumn("item", explode("items"))
        .drop("items")
    )


def _parcels(contents: DataFrame, items: DataFrame, stripe_load: int) -> DataFrame:
    """Return a row per tile and stripe with the ``ids`` of the stripe's ``own`` items, then those of later stripes.

    Stripes are sorted in descending order. Hot items come last, in a negative stripe chosen by hashing the tile. For
    a tile with two blocks, ``sides`` marks the items of each block with a different bit.
    """
    total_load = items.agg(F.sum("load")).first()[0] or 0
    num_stripes = max(4 * get_shuffle_partitions(items), total_load // stripe_load + 1)
    block = col("block")
    other_block = col("other")
    tile_key = [col("basket"), least(block, other_block), greatest(block, other_block)]
    side = (
        when(block < other_block, 1)
        .when(block > other_block, 2)
        .otherwise(0)
        .cast("byte")
        .alias("sides")
    )
    item_bucket, tile_bucket = (
        pmod(xxhash64(*columns), lit(num_stripes)) for columns in (["id"], tile_key)
    )
    stripe = (
        when(col("load") <= stripe_load, item_bucket)
        .otherwise(-1 - tile_bucket)
        .alias("stripe")
    )
    tiles = (
        lookup(contents.filter(col("size") > 1), items, ["item"], spread_by=["basket"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(*tile_key)
        .agg(
            sort_array(
                collect_list(struct(stripe, "id", "giants", side)), asc=False
            ).alias("items")
        )
        .select(
            col("items.stripe").alias("stripes"),
            col("items.id").alias("ids"),
            "items.giants",
            "items.sides",
        )
    )
    start = array_position("stripes", col("stripe"))
    size = F.size("stripes")
    return tiles.withColumn(
        "stripe", explode(array_distinct(F.slice("stripes", 1, size - 1)))
    ).select(
        "stripe",
        (size - F.size(array_remove("stripes", col("stripe")))).alias("own"),
        *(
            F.slice(column, start, size).alias(column)
            for column in ("ids", "giants", "sides")
        ),
    )


def _count_stripe(stripe: pa.Table, min_baskets: int) -> pa.Table:
    """Count co-occurrences of each of the stripe's own items with every later item in the same tile.

    Counts in a negative stripe are partial, so they are not filtered by ``min_baskets``.
    """
    id_lists = stripe["ids"].combine_chunks()
    encoded = id_lists.values.dictionary_encode()
    ids = encoded.dictionary
    item_codes = encoded.indices.to_numpy().astype(np.int64)
    oversized_masks = np.zeros(len(ids), np.int8)
    oversized_masks[item_codes] = stripe["giants"].combine_chunks().values

    offsets = id_lists.offsets.to_numpy()
    own_counts = stripe["own"].to_numpy()
    left_idx = _concat_ranges(offsets[:-1], own_counts)
    num_pairs = np.repeat(offsets[1:], own_counts) - left_idx - 1
    right_idx = _concat_ranges(left_idx + 1, num_pairs)
    sides = stripe["sides"].combine_chunks().values.to_numpy()
    pairs = (
        np.repeat(item_codes[left_idx] * len(ids), num_pairs) + item_codes[right_idx]
    )
    pairs, counts = np.unique(
        pairs[np.repeat(sides[left_idx], num_pairs) & sides[right_idx] == 0],
        return_counts=True,
    )

    left, right = np.divmod(pairs, len(ids))
    oversized_counts = np.bitwise_count(
        oversized_masks[left] & oversized_masks[right]
    ).astype(np.int64)
    keep_mask = (counts + oversized_counts >= min_baskets) | (
        stripe["stripe"][0].as_py() < 0
    )
    columns = [
        ids.take(left[keep_mask]),
        ids.take(right[keep_mask]),
        counts[keep_mask],
        oversized_counts[keep_mask],
    ]
    return pa.table(columns, ["one", "other", "ordinary", "giants"])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )
