"""Tests for allocating token counts to document sections."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from cellarbook.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    columns_to_sections,
    lines,
    sentences,
)
from cellarbook.llm.tokenizing import tokenizer_file
from tests.llm.corpora import make_documents_df, generate_text
from tests.support.compare import assert_column_values


def allocate_tokens_brute_force(
    tokenizer: Tokenizer, sections: list[str], rule: str
) -> tuple[int, list[float]]:
    """Count boundary-crossing and per-section tokens by comparing an independent tokenizer's offsets with every section."""
    spans = list(
        itertools.pairwise(itertools.accumulate(map(len, sections), initial=0))
    )
    n_crossing, counts = 0, [0.0] * len(sections)
    for start, end in tokenizer.encode("".join(sections)).offsets:
        overlaps = {
            i: overlap
            for i, (span_start, span_end) in enumerate(spans)
            if (overlap := min(end, span_end) - max(start, span_start)) > 0
        }
        n_crossing += len(overlaps) > 1
        assigned_section = {
            "first": min(overlaps),
            "last": max(overlaps),
            "majority": max(overlaps, key=overlaps.get),
        }.get(rule)
        for i, overlap in overlaps.items():
            counts[i] += (
                overlap / (end - start)
                if rule == "proportional"
                else i == assigned_section
            )
    return n_crossing, counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_boundary_crossing_tokens_follow_allocation_rule(spark, rule):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(1)
    documents = []
    tokenizer.post_processor = None
    for i in range(40):
        text = f"{generate_text(i, 12, 'fr')} 日本語🙂 international {generate_text(i, 12)}"
        boundaries = [0, *sorted(rng.choices(range(len(text)), k=i)), len(text)]
        documents.append(
            [text[start:stop] for start, stop in itertools.pairwise(boundaries)]
        )
    input_df = spark.createDataFrame(
        [*enumerate(documents), (98, [None]), (99, None)],
        "doc_id LONG, parts ARRAY<STRING>",
    )
    result = count_tokens(
        input_df, col("parts"), tokenizer_file("byte_bpe_50k.tiktoken"), rule=rule
    )
    for row, sections in zip(
        result.orderBy("doc_id").collect(), [*documents, [""], []], strict=True
    ):
        n_crossing, counts = allocate_tokens_brute_force(tokenizer, sections, rule)
        assert row.n_crossing == n_crossing and [
            section.tokens for section in row.sections
        ] == pytest.approx(counts)
        assert [
            "".join(sections)[section.start : section.end] for section in row.sections
        ] == sections


def test_sections_cover_entire_text(spark):
    assert_column_values(
        spark, lines, {"a\n\nb": ["a\n", "\n", "b"], "": [], None: None}
    )
    assert_column_values(
        spark,
        sentences,
        {"One. Two?!\n\n3": ["One. ", "Two?!\n\n", "3"], "...": ["..."], "": []},
    )
    assert_column_values(
        spark,
        lambda text: columns_to_sections(text, lit("b")),
        {"a": ["a\n", "b\n"], None: [None, "b\n"]},
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    result = count_tokens(
        make_documents_df(spark, [" " * 1_200_000 + "x"]),
        lines("text"),
        tokenizer_file("byte_bpe_50k.tiktoken"),
    )
    assert result.first().n_tokens == 1_200_000
