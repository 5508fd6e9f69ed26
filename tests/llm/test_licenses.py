"""Tests for the set-similarity join between sentences and license templates."""

import random
from fractions import Fraction

import pytest

from cellarbook.llm.jobs import license_labels
from cellarbook.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, generate_text, write_tables


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_do_not_drop_or_duplicate_matches(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(25)]

    def generate_sentence(max_words: int) -> list[str]:
        return rng.choices(
            vocabulary, [1 / (i + 1) for i in range(25)], k=rng.randint(1, max_words)
        )

    templates = {f"t{i}": generate_sentence(14) for i in range(15)}
    documents = [[generate_sentence(25) for _ in range(8)] for _ in range(25)]
    texts = [
        "".join(
            " ".join(words) + rng.choice([". ", "!\n", "\n\n"]) for words in sentences
        )
        for sentences in documents
    ]
    expected = [
        sorted(
            (
                sum(map(len, sentences[:index])),
                len(words),
                label,
                len({*words} & {*template}) / len({*template}),
            )
            for index, words in enumerate(sentences)
            for label, template in templates.items()
            if Fraction(len({*words} & {*template}), len({*template}))
            >= Fraction(str(threshold))
        )
        for sentences in documents
    ]
    template_texts = {label: [" ".join(words)] for label, words in templates.items()}
    result = (
        scan_licenses(
            make_documents_df(spark, texts), template_texts, {}, threshold=threshold
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        any(expected) and [list(map(tuple, row.matches)) for row in result] == expected
    )


def test_detects_rewrapped_and_reworded_notices(spark, tmp_path):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Er kam mit.\nReleased under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "# Permission is granted, free of charge, to anyone obtaining a\n# copy of this software and associated "
        "documentation files, to deal\n# in the Software without any restriction": "mit",
        "All seats are reserved. You have rights.": "",
        generate_text(1, 300): "",
    }
    data_dir = write_tables(
        tmp_path,
        documents=[
            {"doc_id": i, "text": text} for i, text in enumerate(expected_labels)
        ],
    )
    result = license_labels(spark, data_dir).orderBy("doc_id").collect()
    assert [row.labels for row in result] == list(expected_labels.values())
    assert [row.score for row in result] == pytest.approx([1, 1, 1, 22 / 24, 0, 0])


def test_spdx_tags_match_only_listed_licenses(spark):
    expected_labels = {
        "MIT OR Apache-2.0": ["apache", "mit"],
        "GPL-2.0-or-later": ["gpl"],
        "LGPL-2.1-only": ["lgpl"],
        "BSD-3-Clause": ["bsd"],
        "CC0-1.0": ["public-domain"],
        "Zlib": [],
    }
    tagged_df = make_documents_df(
        spark,
        [f"// SPDX-License-Identifier: {tag}\n\nint main;" for tag in expected_labels],
    )
    result = (
        scan_licenses(tagged_df).orderBy("doc_id").select("matches.label").collect()
    )
    assert [row.label for row in result] == list(expected_labels.values())


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_documents_df(spark, ["text"]), {"label": ["..."]})
