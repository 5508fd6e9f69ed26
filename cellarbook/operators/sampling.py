"""Deterministic stratified sampling that depends only on the data and the seed, not on row order or partitioning.

Each row gets an exponentially distributed arrival time, and the earliest rows in each stratum are selected. For ``c``
duplicate rows, the first inter-arrival time has rate ``c``, the next has rate ``c - 1``, and so on. This generates
the earliest duplicates directly, however many there are.

Only rows that arrive within a time threshold are shuffled. A row can be filtered out by its hash alone unless it is
heavily duplicated, and a small presample detects those heavy hitters. If too few rows pass, sampling is retried with
a higher threshold.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    rand,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from cellarbook.operators.joins import lookup
from cellarbook.operators.ranking import top_per_group
from cellarbook.sources.scratch import stage

# Expected number of times a heavily duplicated row appears in the presample. Detection needs two hits, and fails
# with probability 1e-20.
_EXPECTED_SAMPLE_HITS = 50


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int, margin: float = 1.0
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement, or all rows if the stratum is smaller.

    Adds ``sample_no``, numbered from 1 within each stratum, and ``weight``, the number of rows each sampled row
    represents. Duplicates are sampled independently. ``margin`` scales the initial threshold and never affects results.
    """
    stratum_sizes = stage(df.groupBy(stratum).agg(count("*").alias("_rows")))
    target_size = least("_rows", lit(size))
    target_total = stratum_sizes.dropna().agg(zeroifnull(F.sum(target_size))).first()[0]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hashed = df.withColumn(
        "_fingerprint", xxhash64(*df.columns, *map(isnull, df.columns))
    )
    hashed = lookup(hashed, stratum_sizes, [stratum], spread_by=["_fingerprint"])
    for attempt in itertools.count():
        expected_rows = margin * 4**attempt * (size + 6 * math.sqrt(size) + 20)
        sample = stage(
            top_per_group(
                _filter_by_threshold(hashed, size, seed, expected_rows),
                [stratum],
                ["_time"],
                size,
                "sample_no",
            )
        )
        if sample.count() == target_total:
            return sample.select(
                *df.columns, "sample_no", (col("_rows") / target_size).alias("weight")
            )


def _filter_by_threshold(
    hashed: DataFrame, size: int, seed: int, expected_rows: float
) -> DataFrame:
    """Return the rows whose ``_time`` is within a threshold set to pass about ``expected_rows`` rows per stratum."""
    threshold = when(
        col("_rows") > expected_rows, -log1p(-expected_rows / col("_rows"))
    ).otherwise(math.inf)
    heavy_cutoff = greatest(sqrt(_EXPECTED_SAMPLE_HITS / threshold), lit(1.0))
    hit_counts = (
        hashed.filter(rand(seed) < _EXPECTED_SAMPLE_HITS / heavy_cutoff)
        .groupBy("_fingerprint")
        .count()
    )
    heavy_hitters = stage(
        hit_counts.filter(col("count") > 1).select(
            "_fingerprint", lit(True).alias("_common")
        )
    )

    def interarrival_time(copy_no: Column, copies: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(lit(seed), "_fingerprint", copy_no.cast("long")), 12
        )
        return -log((bits + 0.5) / 2.0**52) / (copies - copy_no + 1)

    copies = col("_copies")
    copy_no = col("_copy_no")
    cols = hashed.columns
    return (
        lookup(
            hashed,
            heavy_hitters,
            ["_fingerprint"],
            spread_by=["_fingerprint"],
            how="left",
        )
        .filter(col("_common") | (interarrival_time(lit(1), heavy_cutoff) <= threshold))
        .groupBy(*cols)
        .agg(count("*").alias("_copies"))
        .filter(interarrival_time(lit(1), copies) <= threshold)
        .withColumn("_copy_no", explode(sequence(lit(1), least(copies, lit(size)))))
        .withColumn(
            "_time",
            F.sum(interarrival_time(copy_no, copies)).over(
                Window.partitionBy(*cols).orderBy(copy_no)
            ),
        )
        .filter(col("_time") <= threshold)
    )
