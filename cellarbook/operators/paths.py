"""Breadth-first search depths over many directed graphs at once, for graphs of any size.

Edges are partitioned into blocks of bounded size, and each task fully traverses the paths within a block. A
single-block graph therefore needs only one pass. Larger graphs iterate until no depth improves; the number
of iterations depends on how many block boundaries a path crosses, not on the path length.
"""

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    struct,
)
from pyspark.sql.types import IntegerType, MapType, StringType

from cellarbook.functions.dates import start_of_minute
from cellarbook.operators.joins import filter_newer_records, lookup
from cellarbook.operators.ranking import aggregate_preceding
from cellarbook.sources.scratch import stage
from cellarbook.sources.store import KeyedTable, Store

# Serialize this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges stored in one row, and processed by a task at a time.
EDGES_PER_BLOCK = 20_000

_NODE_KEYS = ["graph", "node"]


def compute_shortest_depths(
    edges: DataFrame, roots: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``graph``, ``node`` and ``depth`` for every node reachable from its graph's root.

    ``roots`` has ``graph`` and ``node``. ``edges`` has ``graph``, ``source``, ``target`` and ``time``, and is read
    twice. Nodes are strings. Times only affect performance: the search is fastest if they tend to increase along paths.
    """
    blocks = stage(_partition_edges(edges, edges_per_block))
    depths = _expand_frontier(blocks, roots.withColumn("depth", lit(0)))
    multi_block_graphs = stage(
        blocks.filter(col("block") == 1).select("graph", lit(True).alias("split"))
    )
    if multi_block_graphs.isEmpty():
        return depths

    depths = stage(
        lookup(
            stage(depths), multi_block_graphs, ["graph"], spread_by=["node"], how="left"
        )
    )
    blocks = stage(
        lookup(
            blocks, multi_block_graphs, ["graph"], spread_by=["block"], how="left_semi"
        )
    )
    single_block_depths = depths.filter(col("split").isNull()).drop("split")
    return single_block_depths.unionByName(
        _relax_until_converged(blocks, depths.filter("split").drop("split"))
    )


def _partition_edges(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Number each graph's edges in time order and split them into blocks of at most ``edges_per_block``."""
    order = ["time", "source", "target"]
    minute = start_of_minute(col("time"))
    numbered = aggregate_preceding(
        edges, "before", F.sum, lit(1), keys=["graph"], order=order, chunk=minute
    )
    block = floor(coalesce("before", lit(0)) / edges_per_block).alias("block")
    return numbered.groupBy("graph", block).agg(
        collect_list(struct("source", "target")).alias("edges")
    )


def _relax_until_converged(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    """Expand from the nodes whose depth just improved until none remain. Only improved depths are upserted."""
    depths = KeyedTable(
        Store(blocks.sparkSession), "depths", frontier.schema, _NODE_KEYS
    )
    neg_depth = -col("depth")
    while not frontier.isEmpty():
        depths.upsert(frontier)
        reached = stage(_expand_frontier(blocks, frontier)).withColumn(
            "nearness", neg_depth
        )
        improved = filter_newer_records(
            reached,
            depths.versions().withColumn("nearness", neg_depth),
            _NODE_KEYS,
            ["nearness"],
        )
        frontier = stage(improved.select(*frontier.columns))
    return depths.read()


def _expand_frontier(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum depth of the frontier nodes and of all nodes reachable from them within a single block."""
    source_nodes = blocks.select(
        "graph", "block", explode(array_distinct("edges.source")).alias("node")
    )
    seeds = (
        frontier.join(source_nodes, ["graph", "node"])
        .groupBy("graph", "block")
        .agg(collect_list(struct("depth", "node")).alias("seeds"))
    )
    search_udf = arrow_udf(_search_blocks, MapType(StringType(), IntegerType()))
    reached = seeds.join(blocks, ["graph", "block"]).select(
        "graph", explode(search_udf("edges", "seeds")).alias("node", "depth")
    )
    return (
        reached.unionByName(frontier)
        .groupBy("graph", "node")
        .agg(F.min("depth").alias("depth"))
    )


def _search_blocks(edges: pa.Array, seeds: pa.Array) -> pa.Array:
    return pa.array(
        map(_search_block, edges.to_pylist(), seeds.to_pylist()),
        pa.map_(pa.string(), pa.int32()),
    )


def _search_block(edges: list[dict], seeds: list[dict]) -> dict[str, int]:
    adjacency = defaultdict(list)
    for edge in edges:
        adjacency[edge["source"]].append(edge["target"])
    queue = sorted((seed["depth"], seed["node"]) for seed in seeds)
    depths: dict[str, int] = {}
    while queue:
        depth, node = heapq.heappop(queue)
        if node not in depths:
            depths[node] = depth
            for target in adjacency[node]:
                heapq.heappush(queue, (depth + 1, target))
    return depths
