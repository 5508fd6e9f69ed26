"""Tests for the generic operators against brute-force results on skewed and edge-case inputs."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from cellarbook.operators import cooccurrence
from cellarbook.operators.components import connected_components
from cellarbook.operators.cooccurrence import STRIPE_LOAD, find_frequent_pairs
from cellarbook.operators.histogram import price_bins
from cellarbook.operators.joins import salted_join
from cellarbook.operators.median import compute_medians
from cellarbook.operators.paths import compute_shortest_depths
from cellarbook.operators.ranking import aggregate_preceding, keep_max_per_key
from cellarbook.operators.sampling import stratified_sample
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import timestamp_at


def create_df(spark: SparkSession, values: list[tuple], columns: str) -> DataFrame:
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*values)))))
    )


def create_skewed_df(spark: SparkSession, num_rows: int) -> DataFrame:
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 10 != 1, col("id") % 1000)
        .cast("long")
    )
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left = create_skewed_df(spark, 3000)
    right = spark.range(1000).select(
        (col("id") / 2).cast("int").alias("key"), col("id").alias("value")
    )
    assert_rows_equal(
        salted_join(left, right, ["key"], spread_by=["id"], how=how),
        rows(left.join(right, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    joined = salted_join(
        create_skewed_df(spark, 90_000),
        spark.range(1000).toDF("key"),
        ["key"],
        spread_by=["id"],
    )
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 7)
    )
    hot_rows_per_partition = [count for _, count in rows(partition_counts)]
    assert sum(hot_rows_per_partition) == 30_060
    assert max(hot_rows_per_partition) < 10_000


def test_keep_max_per_key_preserves_entire_row_including_nulls(spark):
    versions = create_df(
        spark,
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (2, None, "c")],
        "key version value",
    )
    assert_rows_equal(
        keep_max_per_key(versions, ["key"], ["version"]), [(1, 2, None), (2, None, "c")]
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_carry_across_chunks(spark, descending):
    numbers = spark.range(200).withColumn("key", col("id") % 2)
    chunk = floor(col("id") / 7)
    running_totals = aggregate_preceding(
        numbers,
        "before",
        F.sum,
        col("id"),
        keys=["key"],
        order=["id"],
        chunk=chunk,
        descending=descending,
    )
    groups = [sorted(range(key, 200, 2), reverse=descending) for key in (0, 1)]
    assert_rows_equal(
        running_totals,
        [
            (n, n % 2, prefix_sum)
            for ids in groups
            for n, prefix_sum in zip(ids, [None, *accumulate(ids)])
        ],
    )


def test_medians_from_counts(spark):
    rng = random.Random(0)
    counts = [
        (key, value, rng.choice([1, 1, 2, 9]))
        for key in range(200)
        for value in rng.sample(
            [-50.0, -0.5, 0.0, 9.95, 9.96, 9.97, 10.0, 1e12], rng.randint(1, 8)
        )
    ]
    expected = [
        (key, statistics.median(v for k, v, n in counts if k == key for _ in range(n)))
        for key in range(200)
    ]
    counts_df = create_df(spark, [*counts, (200, None, 3)], "key value n")
    assert_rows_equal(
        compute_medians(counts_df, ["key"], "value", "n", "median"), expected
    )


def test_bin_width_is_smallest_round_value_covering_range(spark):
    widths = {
        (5, 5): 1,
        (0.01, 0.2): 0.01,
        (0, 0.2): 0.02,
        (0, 19.99): 1,
        (0.5, 20): 2,
        (-5, 479): 50,
        (1, 1e12): 1e11,
    }
    prices = [(str(span), float(price), 1) for span in widths for price in span]
    counts = create_df(spark, prices, "span purchase_price purchases")
    actual = price_bins(counts, ["span"]).select("span", "bin_width").distinct()
    assert_rows_equal(actual, [(str(span), width) for span, width in widths.items()])


def test_price_bin_lower_bound_is_inclusive(spark):
    counts = create_df(
        spark,
        [(price, 1) for price in (-0.1, 0.3, 0.7, 1.1)],
        "purchase_price purchases",
    )
    assert_rows_equal(
        price_bins(counts),
        [(0, -0.1, 0.1, 1), (4, 0.3, 0.1, 1), (8, 0.7, 0.1, 1), (12, 1.1, 0.1, 1)],
    )


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 150)] + [
        (node, 200) for node in (*range(201, 400), 999)
    ]
    assert_rows_equal(connected_components(create_df(spark, edges, "a b")), expected)


def test_shortest_depths_follow_paths_across_blocks(spark):
    chain = [(1, str(node), str(node + 1), timestamp_at(node)) for node in range(300)]
    shortcut = [
        (1, "0", "side", timestamp_at(900)),
        (1, "side", "200", timestamp_at(-900)),
    ]
    other_edges = [
        (1, "300", "0", timestamp_at(0)),
        (1, "apart", "5", timestamp_at(0)),
        (2, "0", "1", timestamp_at(0)),
    ]
    edges = create_df(spark, chain + shortcut + other_edges, "graph source target time")
    depths = compute_shortest_depths(
        edges, create_df(spark, [(1, "0"), (2, "1")], "graph node"), edges_per_block=160
    )
    chain_depths = [
        (1, str(node), node if node < 200 else node - 198) for node in range(301)
    ]
    assert_rows_equal(depths, [*chain_depths, (1, "side", 1), (2, "1", 0)])


@pytest.mark.parametrize(
    ("min_baskets", "stripe_load", "block_items"),
    [(1, STRIPE_LOAD, 7), (3, STRIPE_LOAD, 999), (3, 150, 5), (12, 1, 3)],
)
def test_frequent_pairs(spark, min_baskets, stripe_load, block_items):
    rng = random.Random(0)
    baskets = [
        [int(rng.expovariate(0.06)) for _ in range(size)]
        for size in [1, 2, 3, 8] * 60 + [60, 90, 200]
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    entries = create_df(
        spark,
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket item",
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert expected
    assert_rows_equal(
        find_frequent_pairs(entries, min_baskets, stripe_load, block_items), expected
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_baskets(spark):
    large_baskets = spark.range(400_000).select(
        (col("id") % 2).alias("basket"), floor(col("id") / 2).alias("item")
    )
    entries = large_baskets.union(
        create_df(spark, [(2, 5), (2, 77), (2, -1)], "basket item")
    )
    assert_rows_equal(find_frequent_pairs(entries, 3), [(5, 77, 3, 3, 3)])


def test_frequent_pairs_splits_large_baskets_across_rows(spark, monkeypatch):
    entries = spark.range(6000).select(
        (col("id") % 10).alias("basket"), floor(col("id") / 10).alias("item")
    )
    original_fn = cooccurrence._parcels
    max_array_sizes = []

    def record_max_array_size(*args) -> DataFrame:
        basket_chunks = original_fn(*args)
        max_array_sizes.append(basket_chunks.agg(F.max(F.size("ids"))).first()[0])
        return basket_chunks

    monkeypatch.setattr(cooccurrence, "_parcels", record_max_array_size)
    assert_rows_equal(
        find_frequent_pairs(entries, 3, block_items=50).groupBy("baskets").count(),
        [(10, 600 * 599 // 2)],
    )
    assert max_array_sizes[0] < 150


def test_sampling_retries_when_margin_is_too_small(spark):
    population = spark.range(40_000).select(
        lit("all").alias("stratum"), greatest("id", lit(9000)).alias("value")
    )
    low_margin_sample = stratified_sample(
        population, "stratum", 20, seed=1, margin=0.05
    )
    assert_rows_equal(
        low_margin_sample,
        rows(stratified_sample(population, "stratum", 20, seed=1, margin=1000)),
    )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    population = spark.range(3000).select(
        (col("id") % 2).alias("stratum"), (col("id") % 700).alias("value")
    )
    sample = rows(stratified_sample(population, "stratum", 50, seed=1))
    assert sample == rows(
        stratified_sample(
            population.orderBy(desc("value")).repartition(3), "stratum", 50, seed=1
        )
    )
    assert sample != rows(stratified_sample(population, "stratum", 50, seed=2))


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    kind = col("id") % 3
    value = (
        when(kind == 0, 0).when(kind == 1, floor(col("id") / 15)).otherwise(col("id"))
    )
    population = spark.range(90_000).select(
        lit("all").alias("stratum"), kind.alias("kind"), value.alias("value")
    )
    sample_counts = dict(
        rows(
            stratified_sample(population, "stratum", 900, seed=0)
            .groupBy("kind")
            .count()
        )
    )
    assert sample_counts == pytest.approx({0: 300, 1: 300, 2: 300}, abs=50)


def test_sampling_avoids_fan_out_on_heavily_duplicated_rows(spark):
    population = spark.range(20_000_000).select(
        lit("all").alias("stratum"), (col("id") < 0).alias("value")
    )
    sample = stratified_sample(population, "stratum", 1000, seed=0)
    assert_rows_equal(
        sample,
        [("all", False, draw_number, 20_000.0) for draw_number in range(1, 1001)],
    )
