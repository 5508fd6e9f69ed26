"""Tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from cellarbook.llm.documents import read_table
from cellarbook.llm.token_store import TokenStore
from cellarbook.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.corpora import write_tables
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def tables(spark, awkward_corpus) -> list[list[dict]]:
    """Return the input rows, followed by the output rows of each stage."""
    dfs = [read_table(spark, awkward_corpus, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], awkward_corpus)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.toArrow().to_pylist() for df in dfs]


def count_documents(rows: list[dict]) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def test_extra_columns_pass_through_unchanged(tables):
    assert all(
        row[column] == column
        for table in tables[:-1]
        for row in table
        for column in ("key", "cut", "copy", "change")
    )


def test_language_filter_labels_prose_and_drops_texts_without_words(tables):
    input_rows, output_rows = tables[:2]
    dropped_texts = {
        text for _, text in count_documents(input_rows) - count_documents(output_rows)
    }
    assert not count_documents(output_rows) - count_documents(input_rows)
    assert {None, "", "7", "!!!"} <= dropped_texts and all(
        len(brute_force.split_words(text)) < 20 for text in dropped_texts
    )
    assert {row["doc_id"]: row["lang"] for row in output_rows}.items() >= {
        (2**62 + 1, "en"),
        (2**62 + 2, "de"),
    }


def test_deduplication_keeps_one_row_with_min_id_per_component(tables):
    input_rows, output_rows = (
        [(row["doc_id"], brute_force.simhash(row["text"])) for row in table]
        for table in tables[1:3]
    )
    components = brute_force.find_connected_components(
        fingerprint for _, fingerprint in input_rows
    )
    assert len(output_rows) == len(components) < len(input_rows)
    for component in components:
        min_id = min(
            (
                doc_id
                for doc_id, fingerprint in input_rows
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )
        assert [
            doc_id for doc_id, fingerprint in output_rows if fingerprint in component
        ] == [min_id]


def test_decontamination_drops_only_contaminated_documents(
    tables, awkward_corpus, tmp_path
):
    input_rows, output_rows = tables[2:4]
    data_dir = write_tables(
        tmp_path, documents=input_rows, benchmark=read_rows(awkward_corpus, "benchmark")
    )
    clean_rows = [
        row
        for row, contamination in zip(
            input_rows, brute_force.benchmark_contamination(data_dir)
        )
        if not contamination[-1]
    ]
    assert (
        count_documents(output_rows)
        == count_documents(clean_rows)
        != count_documents(input_rows)
    )


def test_mixing_meets_target_word_count_per_source(tables, tmp_path):
    input_rows, mixed_rows = tables[3:5]
    allocations = brute_force.source_mix(write_tables(tmp_path, documents=input_rows))
    word_counts = Counter()
    for row in mixed_rows:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(
            brute_force.split_words(row["text"], brute_force.NON_SPACE)
        )
    assert dict(word_counts) == pytest.approx(
        {
            row["source"]: allocation[-1]
            for row, allocation in zip(input_rows, allocations)
        },
        abs=0.5,
    )


def test_tokenization_encodes_every_mixed_row(tables):
    mixed_rows, encoded_rows = tables[4:]
    assert Counter(tuple(row.values()) for row in encoded_rows) == Counter(
        brute_force.encode(count_documents(mixed_rows).elements())
    )


def test_pipeline_writes_same_tokens_without_broadcasts(
    spark, tables, awkward_corpus, output, as_if_large
):
    result = corpus_pipeline.run(spark, awkward_corpus, output=output)
    assert Counter(map(tuple, result.collect())) == Counter(
        tuple(row.values()) for row in tables[-1]
    )
    assert TokenStore(spark, output).documents().count() == len(tables[-1])


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
