"""Wine recommendations based on members' region affinity.

A wine's score for a member is its recent popularity times their affinity for its region relative to other members.
A ``shelf`` is a popularity ranking: there is one per region and one for all wines. A member's best unpurchased wines
must rank near the top of the shelves they buy from, so only those candidates are scored, avoiding a cross join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cellarbook.functions.evaluation import evaluate_once
from cellarbook.functions.wine import name_stem
from cellarbook.operators.joins import lookup
from cellarbook.operators.ranking import (
    aggregate_preceding,
    most_frequent,
    top_per_group,
)
from cellarbook.operators.sizing import get_shuffle_partitions
from cellarbook.plans.purchases.cleaning import read_parsed
from cellarbook.sources.scratch import checkpoint, stage

# Decay factor applied to a buyer's weight for each year since they last purchased the wine.
YEARLY_DECAY = 0.5

# Smoothing prior: the number of pseudo-purchases with average preferences added for each member.
PRIOR_WINES = 10.0

# For most members, the top N wines of a shelf include enough unpurchased candidates.
_SHELF_TOP_N = 40
# Long ranges of candidate ranks are split across tasks in chunks of this size.
_PLACES_PER_RUN = 1000
_ALL_WINES = "(all wines)"


def recommend(purchases: DataFrame, year: int, count: int) -> DataFrame:
    """Return each member's top ``count`` unpurchased wines, based on purchases before ``year``.

    Wines are identified by name stem, so purchasing one vintage excludes the others.
    """
    owned = checkpoint(_get_purchased_wines(purchases, year))
    shelves = stage(_rank_shelves(owned, year))
    candidate_ranks = _places_to_score(owned, shelves, count)
    scored = (
        lookup(candidate_ranks, shelves, ["shelf", "rank"], spread_by=["member_id"])
        .filter(_score() >= col("score_to_beat"))
        .groupBy("member_id", "wine")
        .agg(F.max(_score()).alias("score"))
        .join(owned, ["member_id", "wine"], "left_anti")
    )
    recommendations = top_per_group(
        scored, ["member_id"], [desc("score"), "wine"], count
    )
    return recommendations.select("member_id", "position", "wine")


def _get_purchased_wines(purchases: DataFrame, year: int) -> DataFrame:
    return (
        purchases.filter(col("purchase_year") < year)
        .withColumn("wine", evaluate_once(name_stem(col("product_name"))))
        .filter(col("wine") != "")
        .groupBy("member_id", "wine", "region_code")
        .agg(F.max("purchase_year").alias("last_year"))
    )


def _score() -> Column:
    return col("liking") * col("popularity")


def _places_to_score(owned: DataFrame, shelves: DataFrame, count: int) -> DataFrame:
    """Generate enough ranks per member and shelf to cover ``count`` unpurchased wines, with affinity as ``liking``.

    A single shelf can then fill the list, so the score at its last candidate rank is a lower bound, ``score_to_beat``.
    """
    affinity = PRIOR_WINES + when(
        col("shelf") != _ALL_WINES, F.count("*") / col("shelf_share")
    ).otherwise(0)
    top_n_cutoff = count_if(col("rank") <= _SHELF_TOP_N) + count
    max_rank = when(top_n_cutoff <= _SHELF_TOP_N, top_n_cutoff).otherwise(
        F.count("*") + count
    )
    affinities = checkpoint(
        lookup(
            owned.select("member_id", "wine"),
            shelves,
            ["wine"],
            spread_by=["member_id"],
        )
        .groupBy("member_id", "shelf", "shelf_share")
        .agg(affinity.alias("liking"), max_rank.alias("rank"))
    )
    return (
        lookup(
            affinities,
            shelves.drop("shelf_share"),
            ["shelf", "rank"],
            spread_by=["member_id"],
            how="left",
        )
        .withColumn(
            "score_to_beat",
            zeroifnull(F.max(_score()).over(Window.partitionBy("member_id"))),
        )
        .withColumn("first", explode(sequence(lit(1), "rank", lit(_PLACES_PER_RUN))))
        .repartition(get_shuffle_partitions(owned), "member_id", "first")
        .withColumn(
            "rank",
            explode(
                sequence("first", least("rank", col("first") + _PLACES_PER_RUN - 1))
            ),
        )
        .select("member_id", "shelf", "rank", "liking", "score_to_beat")
    )


def _rank_shelves(owned: DataFrame, year: int) -> DataFrame:
    """Compute each wine's popularity ``rank`` per shelf, and each region shelf's share of all buyers."""
    recency_weight = F.pow(YEARLY_DECAY, year - 1 - col("last_year"))
    wines = checkpoint(
        owned.groupBy("wine", "region_code")
        .agg(F.count("*").alias("buyers"), F.sum(recency_weight).alias("popularity"))
        .groupBy("wine")
        .agg(
            most_frequent("region_code", "buyers").alias("region_code"),
            F.sum("buyers").alias("buyers"),
            F.sum("popularity").alias("popularity"),
        )
        .withColumn(
            "shelf", explode(array_compact(array("region_code", lit(_ALL_WINES))))
        )
    )
    shares = (
        wines.groupBy("shelf")
        .agg(F.sum("buyers").alias("buyers"))
        .select(
            "shelf",
            (col("buyers") / F.max("buyers").over(Window.partitionBy())).alias(
                "shelf_share"
            ),
        )
    )
    # Rank narrow popularity buckets in parallel. The long tail of wines tied at low popularity falls exactly on the
    # buckets' lower bounds, so salt those rows with a hash to avoid skew.
    popularity = col("popularity")
    bucket_width = F.pow(2, floor(log2(popularity)) - 6)
    bucket_start = floor(try_divide(popularity, bucket_width)) * bucket_width
    salt = when(popularity == bucket_start, pmod(F.hash("wine"), lit(256))).otherwise(
        256
    )
    ranked = aggregate_preceding(
        wines.select("shelf", "wine", popularity),
        "ahead",
        F.sum,
        lit(1),
        keys=["shelf"],
        order=["popularity", "wine"],
        chunk=struct(bucket_start.alias("step"), salt.alias("lot")),
        descending=True,
    )
    return (
        ranked.withColumn("rank", coalesce("ahead", lit(0)) + 1)
        .drop("ahead")
        .join(shares, "shelf")
    )


def member_recommendations(
    spark: SparkSession, data_dir: str, *, year: int = 2025, count: int = 10
) -> DataFrame:
    """Recommend wines to every member for the given year, based on all members' earlier purchases."""
    return recommend(read_parsed(spark, data_dir), year, count)
