"""Tests for the algebraic properties of the paragraph multiset hash."""

import itertools

import pytest
from pyspark.sql.functions import array_min, array_repeat, col, lit

from cellarbook.llm.multiset_hash import (
    MultisetHash,
    compare_versions,
    tanimoto_similarity,
    to_hex,
)
from tests.llm.brute_force import paragraph_hash
from tests.llm.corpora import make_documents_df
from tests.support.compare import assert_rows_equal

HASH = MultisetHash()


def test_hash_ignores_order_and_blank_lines_but_not_multiplicity(spark):
    equivalence_classes = [
        ["a\nb", "b\r\n\n a\n"],
        ["a\na\nb"],
        ["a b"],
        ["A\nb"],
        [None, "", " \n"],
        ["a\n" * 65536],
    ]
    fingerprints = dict(
        make_documents_df(spark, sum(equivalence_classes, []))
        .select("text", HASH.of("text"))
        .collect()
    )
    hashes_per_class = [
        {tuple(fingerprints[text]) for text in texts} for texts in equivalence_classes
    ]
    assert all(len(hashes) == 1 for hashes in hashes_per_class) and len(
        set.union(*hashes_per_class)
    ) == len(equivalence_classes)


def test_insert_delete_and_union_match_full_recompute(spark):
    updated_hash = HASH.insert(HASH.delete(HASH.of("text"), lit("b")), lit("d\na"))
    assert (
        make_documents_df(spark, ["a\nb\nc"])
        .select(updated_hash == HASH.of(lit("a\na\nc\nd")))
        .first()[0]
    )
    partial_hashes_df = make_documents_df(spark, ["a\nb", None, "c", "a"]).select(
        HASH.of("text").alias("part")
    )
    full_hash_df = make_documents_df(spark, ["a\na\nb\nc"]).select(HASH.of("text"))
    assert (
        partial_hashes_df.agg(HASH.union(col("part"))).first() == full_hash_df.first()
    )


def test_lanes_wrap_around_on_overflow(spark):
    max_hash = array_repeat(lit(2**31 - 1), HASH.lanes)
    updated_hash = HASH.insert(max_hash, "text")
    assert all(
        make_documents_df(spark, ["a"])
        .select(
            array_min(updated_hash) < 0, HASH.delete(updated_hash, "text") == max_hash
        )
        .first()
    )


def test_tanimoto_similarity_estimates_paragraph_jaccard_index(spark):
    wide_hasher = MultisetHash(1024)
    texts = [
        "\n".join(map(str, range(start, start + 100))) for start in (0, 20, 50, 100)
    ]
    result = make_documents_df(spark, [*texts, ""]).select(
        "doc_id",
        tanimoto_similarity(wide_hasher.of("text"), wide_hasher.of(lit(texts[0]))),
    )
    assert [row[1] for row in sorted(result.collect())] == pytest.approx(
        [1, 80 / 120, 50 / 150, 0, 0], abs=0.05
    )
    assert (
        make_documents_df(spark, [None])
        .select(tanimoto_similarity(wide_hasher.of("text"), wide_hasher.of(lit(""))))
        .first()[0]
        == 1
    )


def test_version_fingerprints_match_full_recompute(spark):
    texts = [
        None,
        "",
        "a\nb",
        "b\n a",
        "a\na\nb",
        "é\n🙂",
        "\n".join(map(str, range(30_000))),
    ]
    pairs = [(old, new, "mine") for old, new in itertools.product(texts, texts)] * 2
    versions_df = spark.createDataFrame(
        pairs, "text STRING, later STRING, fingerprint STRING"
    )
    comparison_df = compare_versions(versions_df, ["later"])
    result = comparison_df.select(
        to_hex("text"),
        to_hex("later.fingerprint"),
        col("later.likeness") == 1,
        "fingerprint",
    )
    hashes = {text: paragraph_hash(text or "") for text in texts}
    expected = [
        (hashes[old], hashes[new], hashes[old] == hashes[new], passthrough)
        for old, new, passthrough in pairs
    ]
    assert_rows_equal(result.toDF("old", "new", "equal", "other"), expected)
    assert compare_versions(versions_df.limit(0), ["later"]).collect() == []
