"""Tests for weighted source mixing with per-source word budgets."""

import itertools
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from cellarbook.llm.mixing import Mix, named_weights
from tests.llm.brute_force import NON_SPACE, targets, split_words
from tests.llm.corpora import generate_text
from tests.support.compare import rows
from tests.support.plans import get_query_plan

WEIGHTS = {
    "hot": 1.0,
    "small": 5.0,
    "middle": 0.6,
    None: 0.3,
    "unwanted": 0.0,
    "blank": 1.0,
    "copies": 0.1,
}


@pytest.fixture(scope="module")
def documents(spark):
    doc_counts = {"hot": 400, "small": 3, "middle": 100, None: 40, "unwanted": 5}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    input_rows = [
        (i, generate_text(i, i % 40), source) for i, source in enumerate(sources)
    ]
    input_rows += [
        (-1, " ", "blank"),
        (-2, None, "blank"),
        *[(None, generate_text("copy", 90), "copies")] * 9,
    ]
    return spark.createDataFrame(input_rows, "doc_id LONG, text STRING, source STRING")


@pytest.fixture(scope="module")
def mix(documents):
    return Mix(documents, named_weights(WEIGHTS), share=0.9, max_epochs=2.5)


def test_each_source_meets_budget_with_at_most_one_truncated_document(mix):
    allocations = mix.shares().collect()
    expected = targets(
        {row.source: row.source_size for row in allocations}, WEIGHTS, 0.9, 2.5
    )
    assert {row.source: row.target for row in allocations} == pytest.approx(expected)
    for source, target in expected.items():
        source_rows = [row for row in allocations if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert sum(not count.is_integer() for count in epochs) <= 1
        assert max(epochs, default=0) - min(epochs, default=0) <= 1


def test_output_word_counts_match_allocations(documents, mix):
    word_counts = Counter()
    text_by_id = {row.doc_id: row.text for row in documents.collect()}
    for row in mix.documents().collect():
        assert text_by_id[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text, NON_SPACE))
    assert word_counts == dict(
        mix.shares().filter("taken > 0").groupBy("doc_id").sum("taken").collect()
    )


def test_source_is_sampled_in_hash_order(documents, mix):
    hashes_df = documents.filter("source = 'hot'").select(
        "doc_id", xxhash64(lit(0), "doc_id", "text").alias("draw")
    )
    sorted_rows = (
        mix.shares()
        .filter("size > 0")
        .join(hashes_df, "doc_id")
        .orderBy("draw")
        .collect()
    )
    assert all(
        a.taken / a.size >= b.taken / b.size for a, b in itertools.pairwise(sorted_rows)
    )
    assert sorted_rows[0].taken > 0 == sorted_rows[-1].taken


def test_sampling_depends_on_seed_but_not_partitioning(documents, mix):
    def resample(seed: int) -> list[tuple]:
        repartitioned_df = documents.repartition(5)
        return rows(
            Mix(
                repartitioned_df,
                named_weights(WEIGHTS),
                share=0.9,
                max_epochs=2.5,
                seed=seed,
            ).shares()
        )

    assert resample(0) == rows(mix.shares()) != resample(1)


def test_plan_has_no_python_udfs_or_single_partition_exchange(mix):
    plan = get_query_plan(mix.shares())
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )
