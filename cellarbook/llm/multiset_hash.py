"""Fingerprint documents with a homomorphic multiset hash of their paragraphs (after Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors modulo 2**32. As a
result, paragraph order doesn't matter, inserting or deleting a paragraph takes one addition or subtraction, and the
fingerprint of a whole corpus is a simple aggregate.

A paragraph's lanes are odd integers from -255 to 255, so two different multisets collide with a probability of 2**-8
per lane. The sums are also random projections, whose inner product estimates how many paragraphs two texts share. The
hash is not designed to resist adversarial collisions.
"""

import hashlib
import itertools
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    pmod,
    struct,
    transform,
    try_divide,
    zip_with,
)

from cellarbook.llm.batches import (
    ROWS_PER_BATCH,
    make_list_array,
    map_texts,
    text_bytes,
)
from cellarbook.operators.sizing import set_default_arrow_batch_size

MODULUS = 1 << 32


@dataclass(frozen=True)
class MultisetHash:
    """Column expressions for fingerprints, represented as arrays of ``lanes`` signed 32-bit integers.

    A paragraph is a line stripped of surrounding ASCII whitespace. Blank lines are skipped, and duplicate paragraphs
    count once per occurrence. Null, empty and blank texts have a zero fingerprint, and long texts are not truncated.
    Rows are hashed independently, so ids, duplicate rows and other columns have no effect.
    """

    lanes: int = 64

    def of(self, text: Column | str) -> Column:
        return map_texts(text, self._sum_paragraphs, "ARRAY<INT>")

    def insert(self, fingerprint: Column | str, paragraphs: Column | str) -> Column:
        """Return the fingerprint with a text's paragraphs added."""
        return _add_fingerprints(fingerprint, self.of(paragraphs))

    def delete(self, fingerprint: Column | str, paragraphs: Column | str) -> Column:
        """Return the fingerprint with a text's paragraphs removed."""
        return zip_with(
            fingerprint,
            self.of(paragraphs),
            lambda a, b: _wrap_to_int32(a.cast("long") - b),
        )

    def revise(
        self, fingerprint: Column | str, old: Column | str, new: Column | str
    ) -> Column:
        """Update the fingerprint incrementally from ``old`` to ``new``, hashing only added and removed paragraphs."""
        return _add_fingerprints(
            fingerprint,
            arrow_udf(self._sum_changes, "ARRAY<INT>")(
                text_bytes(old), text_bytes(new)
            ),
        )

    def union(self, fingerprint: Column) -> Column:
        """Aggregate a group's fingerprints into one covering all its paragraphs. Empty input returns zero."""
        sums = (
            F.sum(fingerprint[lane].cast("decimal(20)")) % MODULUS
            for lane in range(self.lanes)
        )
        return array(
            *(_wrap_to_int32(coalesce(lane.cast("long"), lit(0))) for lane in sums)
        )

    def _sum_paragraphs(self, texts: pa.BinaryArray) -> pa.ListArray:
        return self._as_lists(
            [self._sum_vectors(_split_paragraphs(text)) for text in texts]
        )

    def _sum_changes(self, old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        counts = (
            (Counter(_split_paragraphs(old)), Counter(_split_paragraphs(new)))
            for old, new in zip(old_texts, new_texts)
        )
        diffs = (
            ((new - old).elements(), (old - new).elements()) for old, new in counts
        )
        return self._as_lists(
            [
                self._sum_vectors(added) - self._sum_vectors(removed)
                for added, removed in diffs
            ]
        )

    def _sum_vectors(self, paragraphs: Iterable[bytes]) -> np.ndarray:
        total = np.zeros(self.lanes, np.int64)
        for batch in itertools.batched(paragraphs, ROWS_PER_BATCH):
            hashes = b"".join(
                [hashlib.shake_128(paragraph).digest(self.lanes) for paragraph in batch]
            )
            total += 2 * np.frombuffer(hashes, np.int8).reshape(-1, self.lanes).sum(
                axis=0
            ) + len(batch)
        return total

    def _as_lists(self, sums: list[np.ndarray]) -> pa.ListArray:
        return make_list_array(
            np.arange(len(sums) + 1) * self.lanes,
            np.array(sums, np.int64).astype(np.int32).ravel(),
        )


def compare_versions(
    documents: DataFrame,
    version_cols: Sequence[str],
    hasher: MultisetHash = MultisetHash(),
) -> DataFrame:
    """Fingerprint ``text`` and its versions in ``version_cols``, and compute each version's similarity to ``text``.

    ``text`` is replaced by its fingerprint. Each version column is replaced by a struct of its ``fingerprint``, derived
    from that of ``text`` by deleting and inserting paragraphs, and the Tanimoto similarity of the two (``likeness``).

    Null texts are treated as empty, two empty texts have similarity 1, and long texts are not truncated. All rows are
    returned, including duplicates. Other columns pass through regardless of name, and empty input returns no rows.
    """

    def build_comparison(name: str) -> Column:
        return struct(
            col(name).alias("fingerprint"),
            tanimoto_similarity("text", name).alias("likeness"),
        )

    set_default_arrow_batch_size(documents.sparkSession)
    base = hasher.of("text")
    hashed = documents.withColumns(
        {"text": base}
        | {name: hasher.revise(base, "text", name) for name in version_cols}
    )
    return hashed.withColumns({name: build_comparison(name) for name in version_cols})


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Tanimoto coefficient of two fingerprints, from 0 to 1. It is 1 if and only if they are equal.

    This estimates the fraction of paragraphs the two texts have in common, to within about 0.06 with 64 lanes.
    """
    dot = _array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))
    squared_distance = _array_sum(
        zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2))
    )
    return greatest(
        coalesce(try_divide(dot, dot + squared_distance), lit(1.0)), lit(0.0)
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as eight lowercase hex digits per lane."""
    digits = transform(
        fingerprint,
        lambda lane: F.right(F.hex(lane.cast("long") + 2 * MODULUS), lit(8)),
    )
    return lower(array_join(digits, ""))


def _split_paragraphs(text: pa.Scalar) -> list[bytes]:
    return [
        paragraph for line in text.as_py().split(b"\n") if (paragraph := line.strip())
    ]


def _add_fingerprints(fingerprint: Column | str, delta: Column) -> Column:
    return zip_with(fingerprint, delta, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def _wrap_to_int32(lane: Column) -> Column:
    return (pmod(lane + MODULUS // 2, lit(MODULUS)) - MODULUS // 2).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
