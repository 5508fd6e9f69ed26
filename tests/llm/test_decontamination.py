"""Tests for Wu-Manber multi-pattern search and benchmark contamination detection."""

import numpy as np
import pytest

from cellarbook.llm.decontamination import find_contamination
from cellarbook.llm.documents import read_table
from cellarbook.llm.wu_manber import PatternTable
from tests.llm.corpora import make_documents_df
from tests.support.compare import assert_rows_equal, rows


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 50), (2, 20), (3, 4), (10, 2), (10, 300)]
)
def test_pattern_search_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    codes = rng.integers(-1, alphabet, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(codes, length)
    patterns = np.unique(
        np.vstack(
            [windows[::97], windows[-1], rng.integers(0, alphabet, (20, length))]
        ),
        axis=0,
    )
    expected = np.nonzero((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*PatternTable(patterns).search(codes))) == list(zip(*expected))


def test_windows_do_not_cross_document_boundaries(spark):
    benchmark_df = spark.createDataFrame(
        [("q", "a b c d"), (None, "Z")], "item_id STRING, text STRING"
    )
    result = find_contamination(
        make_documents_df(spark, ["x a b", "c d x", "x B,c\nD z"]).coalesce(1),
        benchmark_df,
        window_words=3,
    )
    assert_rows_equal(
        result, [(0, 3, [], []), (1, 3, [], []), (2, 5, [1, 2, 3, 4], ["q"])]
    )


def test_sharding_benchmark_does_not_change_result(spark, awkward_corpus):
    tables = [
        read_table(spark, awkward_corpus, name) for name in ("documents", "benchmark")
    ]
    assert_rows_equal(
        find_contamination(*tables, share_bytes=250), rows(find_contamination(*tables))
    )


def test_empty_benchmark_produces_no_matches(spark, empty_corpus):
    result = find_contamination(
        make_documents_df(spark, ["a b", None]),
        read_table(spark, empty_corpus, "benchmark"),
    )
    assert_rows_equal(result, [(0, 2, [], []), (1, 0, [], [])])
