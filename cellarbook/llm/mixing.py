"""Resample corpus sources to target mixture weights using only DataFrame operations.

Each source's documents are ordered by hash and sampled cyclically until its word budget is reached: zero or more full
epochs, then the documents before a cutoff, and finally the leading words of the document at the cutoff.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellarbook.llm.documents import unique_column_name
from cellarbook.operators.joins import lookup
from cellarbook.operators.ranking import aggregate_preceding
from cellarbook.operators.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_if_small,
)
from cellarbook.sources.scratch import stage

WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE_BEFORE = rf"\G[\x20\x09-\x0D]*+{WORD}"

# Use several ranges per partition to reduce skew from uneven assignment of ranges to partitions.
RANGES_PER_PARTITION = 16

# Returns the weight column for a DataFrame with one row per ``source``.
Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    def get_weight(source: Column) -> Column:
        matches = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*matches, lit(float(default)))

    return get_weight


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to sources round-robin, in code point order with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in weights])[source_index % len(weights)]

    return get_weight


class Mix:
    """Computes how much of each document to sample, given ``doc_id``, ``source`` and ``text``.

    The total budget is ``share`` times the corpus word count, split across sources by weight. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed by weight. A source's budget is its rounded
    target and is met exactly. The result depends on the rows and ``seed``, not on row order or partitioning.

    Null is a valid source. Sources with a null or non-positive weight are not sampled. Null and blank texts have zero
    words, and long texts are counted in full. Ids may be null or non-unique, and duplicate rows count as separate
    documents. Empty input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        *,
        share: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        self._documents = documents
        text = coalesce("text", lit(""))
        # Wrap the source in a struct to make the join key null-safe.
        self._ring = struct(col("source").alias("source"))
        self._turn = struct(
            xxhash64(lit(seed), "doc_id", text).alias("draw"),
            col("doc_id").alias("doc_id"),
        )
        word_count = regexp_count(text, lit(WORD)).cast("long")
        sizes = repartition_if_small(documents).select(
            self._ring, self._turn, word_count
        )
        self._sizes = stage(sizes.toDF("ring", "turn", "size"))
        self._sources = stage(
            _compute_source_budgets(self._sizes, weights, share, max_epochs)
        )

    def shares(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken``, ``source``."""
        partial_epoch_words = least(greatest("left", lit(0)), "size")
        sampled_words = (col("epochs") * col("size") + partial_epoch_words).alias(
            "taken"
        )
        return self._walk().select(
            "turn.doc_id", "size", "source_size", "target", sampled_words, "ring.source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, one row per sampled copy of a non-blank document.

        The text at each source's cutoff is truncated. To avoid shuffling text, each row only compares its sort key
        (``turn``) with the cutoff.
        """
        key_col, cutoff_col, copy_col = (
            unique_column_name(self._documents, name)
            for name in ("ring", "cut", "copy")
        )
        cutoffs = stage(
            self._cuts()
            .select("ring", struct("epochs", "turn", "size", "left"))
            .toDF(key_col, cutoff_col)
        )
        non_blank = self._documents.filter(col("text").rlike(WORD)).withColumn(
            key_col, self._ring
        )
        joined = lookup(non_blank, cutoffs, [key_col], spread_by=["doc_id"])
        cutoff = col(cutoff_col)

        n_copies = cutoff["epochs"] + when(self._turn < cutoff["turn"], 1).otherwise(0)
        full_docs = joined.withColumn(
            copy_col, explode(array_repeat(lit(0), n_copies.cast("int")))
        )
        remaining_words = explode(sequence(cutoff["left"], lit(1), -cutoff["size"]))
        words = regexp_extract_all("text", lit(_WORD_WITH_SPACE_BEFORE), 0)
        truncated = array_join(F.slice(words, 1, col(copy_col).cast("int")), "")
        cutoff_docs = (
            joined.filter(self._turn == cutoff["turn"])
            .dropDuplicates([key_col])
            .withColumn(copy_col, remaining_words)
        )
        cutoff_docs = cutoff_docs.withColumn(
            "text",
            when(col(copy_col) < cutoff["size"], truncated).otherwise(col("text")),
        )
        return full_docs.unionByName(cutoff_docs).drop(key_col, cutoff_col, copy_col)

    def _cuts(self) -> DataFrame:
        """Return each source's budget with the ``turn``, ``size`` and words ``left`` at its cutoff, if it has one."""
        sampled = stage(
            self._walk().filter(col("left") > 0).select("ring", "turn", "size", "left")
        )
        cutoff_keys = stage(
            sampled.filter(col("left") <= col("size")).select("ring", "turn")
        )
        # Duplicate rows share a sort key, so measure the cutoff from the first of them.
        cutoff_rows = sampled.join(
            broadcast_if_small(cutoff_keys), ["ring", "turn"], "left_semi"
        )
        cutoffs = cutoff_rows.groupBy("ring", "turn", "size").agg(
            F.max("left").alias("left")
        )
        return self._sources.join(cutoffs, "ring", "left")

    def _walk(self) -> DataFrame:
        """Join each document to its source's budget and add ``left``, the last epoch's unspent words at that document.

        Hashes are uniform, so equal-width hash ranges hold roughly equal numbers of documents. A large source is split
        into many independently sorted ranges, and per-range totals carry the prefix sum across them.
        """
        joined = lookup(self._sizes, self._sources, ["ring"], spread_by=["turn"])
        range_id = floor((col("turn.draw") / 2.0**64 + 0.5) * col("ranges"))
        prefix_sums = aggregate_preceding(
            joined,
            "before",
            F.sum,
            col("size"),
            keys=["ring"],
            order=["turn.draw", "turn.doc_id"],
            chunk=range_id,
        )
        return prefix_sums.withColumn(
            "left", col("remainder") - coalesce("before", lit(0))
        )


def _compute_source_budgets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return each source's target, split into full ``epochs`` and a ``remainder``, and its number of hash ``ranges``.

    Uses water-filling: sources saturate in order of cap divided by weight. Assuming all earlier sources are saturated,
    a source and its successors split the remaining budget at a candidate level, in words per unit of weight. The true
    level is the maximum candidate, so no iteration is needed.
    """
    size = col("source_size")
    weight = col("weight")
    sources = sizes.groupBy("ring").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = sources.withColumn(
        "weight", greatest(weights(col("ring.source")), lit(0.0))
    )

    cap = when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(try_divide(cap, weight), "ring")
    preceding_caps = (
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    desc_window = Window.orderBy(try_divide(cap, weight).desc(), desc("ring"))
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_budget = F.sum(size).over(global_window) * float(share)
    levels = sources.withColumn(
        "level", try_divide(total_budget - preceding_caps, remaining_weight)
    )
    targets = levels.withColumn(
        "target", least(cap, weight * F.max("level").over(global_window))
    )

    budget = least(F.round("target").cast("long"), floor(cap))
    n_ranges = (
        RANGES_PER_PARTITION
        * get_shuffle_partitions(sizes)
        * col("documents")
        / F.sum("documents").over(global_window)
    )
    return targets.select(
        "ring",
        "source_size",
        "target",
        call_function("div", budget, greatest(size, lit(1))).alias("epochs"),
        (budget % greatest(size, lit(1))).alias("remainder"),
        ceil(n_ranges).alias("ranges"),
    )
