"""Taste segmentation: k-means clustering of members by each product type's share of their purchases.

Feature vectors have one dimension per type. Types are dictionary labels or two-character codes, so the
dimensionality doesn't grow with the number of purchases.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from cellarbook.operators.sizing import broadcast_if_small
from cellarbook.plans.purchases.cleaning import read_cleaned
from cellarbook.sources.scratch import checkpoint
from cellarbook.sources.store import publish

# K-means can converge to a local optimum around a few outliers, so keep the best of several initialisations.
NUM_STARTS = 3


def assign_segments(
    purchases: DataFrame, segments: int, seed: int
) -> tuple[DataFrame, Column]:
    """Return each member's ``purchases``, ``segment`` and type shares (``features``), plus the array of types."""
    counts = checkpoint(purchases.groupBy("member_id", "product_type").count())
    types = lit(sorted(counts.agg(collect_set("product_type")).first()[0])).cast(
        "array<string>"
    )
    members = counts.groupBy("member_id").agg(
        F.sum("count").alias("purchases"),
        map_from_entries(collect_list(struct("product_type", "count"))).alias("counts"),
    )
    shares = transform(
        types,
        lambda name: zeroifnull(try_element_at("counts", name)) / col("purchases"),
    )
    profiles = checkpoint(
        members.select(
            "member_id", "purchases", array_to_vector(shares).alias("features")
        )
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(k=segments, maxIter=100, tol=1e-3, predictionCol="segment")
        models = (
            kmeans.setSeed(NUM_STARTS * seed + run).fit(profiles)
            for run in range(NUM_STARTS)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    return assignments, types


def describe_segments(members: DataFrame, types: Column) -> DataFrame:
    """Return each segment's member count and centroid (``centre``), the mean share of each type."""
    centroids = members.groupBy("segment").agg(
        count("*").alias("members"),
        vector_to_array(Summarizer.mean(col("features"))).alias("shares"),
    )
    return centroids.select(
        "segment", "members", map_from_arrays(types, "shares").alias("centre")
    )


def compute_centroid_distances(members: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each member's Euclidean distance from their segment's centroid."""
    diffs = zip_with(
        vector_to_array("features"),
        map_values("centre"),
        lambda share, mean: share - mean,
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    joined = members.join(broadcast_if_small(segments), "segment")
    return joined.select(
        "member_id", "purchases", "segment", distance.alias("distance")
    )


def member_taste_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 8,
    seed: int = 0,
    output: str | None = None
) -> DataFrame:
    """Cluster members by the mix of product types they buy, and write each segment's size and centroid."""
    members, types = assign_segments(read_cleaned(spark, data_dir), segments, seed)
    return compute_centroid_distances(
        members, publish(describe_segments(members, types), output, "segments")
    )
