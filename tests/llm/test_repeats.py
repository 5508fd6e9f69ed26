"""Tests for suffix sorting and exact substring deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarbook.llm import repeats
from cellarbook.llm.repeats import Windows, remove_repeats
from cellarbook.llm.suffix_sorting import sort_suffixes
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import make_documents_df, generate_text

FRAGMENTS = [b"\0", b"a", b"\xff", b"ab" * 15, b"a" * 25]


def assert_matches_brute_force(spark, texts: list[str], **options) -> None:
    result = (
        remove_repeats(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    expected = remove_repeated_spans(
        [text.encode() for text in texts], options.get("min_bytes", 200)
    )
    assert [(list(map(tuple, row.removed)), row.kept) for row in result] == list(
        expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=20), st.integers(1, 90)
)
def test_sort_suffixes_returns_suffix_and_lcp_arrays(fragments, max_length):
    data = b"".join(fragments)
    starts = np.arange(len(data) + 1)
    suffix_array, lcp_array = sort_suffixes(
        data, starts, np.minimum(starts + max_length, len(data))
    )
    suffixes = [data[start : start + max_length] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and suffixes == sorted(suffixes)
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]


def test_window_anchor_is_position_independent(monkeypatch):
    monkeypatch.setattr(repeats, "WINDOWS_AT_ONCE", 100)
    text = generate_text(1, 200).encode()
    windows = Windows(60)
    anchor_offsets = [
        anchor - start
        for first, stop, anchor in windows.anchors(text)
        for start in range(first, stop)
    ]
    assert anchor_offsets == [
        next(windows.anchors(text[start : start + 60]))[2]
        for start in range(len(text) - 59)
    ]


@pytest.mark.parametrize("period", [b"a", b"spam ", b"one line after another\n"])
def test_long_periodic_text_produces_few_chunks(period):
    text = period * (200_000 // len(period))
    chunks = list(Windows(200).pieces(text))
    assert len(chunks) < 20 and chunks[-1].stop == len(text) - 199


def test_min_length_is_inclusive_and_matches_do_not_span_documents(spark):
    passage_a, passage_b, passage_c = (generate_text(i, 100)[:200] for i in range(3))
    texts = [
        f"1{passage_a}2",
        f"3{passage_a}4",
        f"5{passage_b[:199]}6",
        f"7{passage_b[:199]}8",
        passage_c[:100],
        passage_c[100:],
        passage_c,
        "z" * 201,
    ]
    result = remove_repeats(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept.decode() for row in result] == ["12", "34", *texts[2:-1], ""]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_limit"), [(1, 1000), (11, 1000), (14, 2), (30, 3)]
)
def test_small_alphabet_texts_match_brute_force(spark, min_bytes, bucket_limit):
    rng = random.Random(min_bytes)
    texts = [
        "".join(rng.choices(["a", "b", "abaab", "aaaaaaaaa"], k=rng.randrange(80)))
        for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*texts, "c"], min_bytes=min_bytes, bucket_limit=bucket_limit
    )


def test_frequent_passages_do_not_cause_bucket_skew(spark, monkeypatch):
    line = generate_text("line", 100)[:150]
    passage = generate_text("passage", 70)
    max_bucket_sizes = []
    texts = [
        f"{generate_text(i, 30)}{line}{generate_text(-i, 30)}{passage}{generate_text((i, i), 30)}"
        for i in range(1, 150)
    ]
    original_map_buckets = repeats.map_buckets

    def spy_map_buckets(chunks_df, *args):
        max_bucket_sizes.append(
            chunks_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_map_buckets(chunks_df, *args)

    monkeypatch.setattr(repeats, "map_buckets", spy_map_buckets)
    assert_matches_brute_force(
        spark, texts + [generate_text("copy", 90)] * 80, bucket_limit=10
    )
    assert max_bucket_sizes[0] <= 10


def test_extra_duplicates_do_not_increase_chunks_to_split(spark, monkeypatch):
    line = generate_text("line", 100)[:150]
    original_cut_finer = repeats._cut_finer
    chunk_counts = []
    texts = [
        f"{generate_text(i, 30)}{line}{generate_text(-i, 30)}" for i in range(1, 9)
    ]

    def spy_cut_finer(chunks_df, *args, **kwargs):
        chunk_counts[-1] += chunks_df.count()
        return original_cut_finer(chunks_df, *args, **kwargs)

    monkeypatch.setattr(repeats, "_cut_finer", spy_cut_finer)
    for n_duplicates in (10, 40):
        chunk_counts.append(0)
        assert_matches_brute_force(
            spark, texts + [texts[0]] * n_duplicates, bucket_limit=5
        )
    assert 0 < chunk_counts[0] == chunk_counts[1]
