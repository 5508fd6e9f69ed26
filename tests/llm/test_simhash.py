"""Tests for SimHash fingerprints and the Hamming-distance range join."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cellarbook.llm import simhash
from cellarbook.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


@pytest.mark.parametrize("shingle_words", [1, 4])
def test_simhash_matches_brute_force_on_short_and_repetitive_texts(
    spark, shingle_words
):
    texts = [
        None,
        "",
        " ",
        "One",
        "a\tb  C",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        "É é\u00a0x",
    ]
    result = (
        make_documents_df(spark, texts)
        .select("text", simhash.simhash(col("text"), shingle_words))
        .collect()
    )
    assert {text: fingerprint % 2**64 for text, fingerprint in result} == {
        t: brute_force.simhash(t, shingle_words) for t in texts
    }


@pytest.mark.parametrize(
    ("max_distance", "tile_points", "cell_points"),
    [(4, 1000, 128), (4, 16, 0), (1, 1000, 128)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, monkeypatch, max_distance, tile_points, cell_points
):
    monkeypatch.setattr(simhash, "EXPECTED_CELL_POINTS", cell_points)
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint: int, count: int, bit_width: int = 64) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), count)
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    dense_cluster = {
        flip_random_bits(centres[2], rng.randrange(9), bit_width=24) for _ in range(200)
    }
    boundary_cases = {
        flip_random_bits(centre, max_distance + extra)
        for centre in centres
        for extra in (0, 1)
    }
    fingerprints = list({*centres, *dense_cluster, *boundary_cases})
    fingerprints_df = stage(
        spark.createDataFrame(
            pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
        )
    )

    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for edge in (
        simhash.link_fingerprints(
            fingerprints_df, max_distance, tile_points=tile_points
        )
        .distinct()
        .collect()
    ):
        merged = components[edge.one % 2**64] | components[edge.other % 2**64]
        components.update(dict.fromkeys(merged, merged))
    expected = brute_force.find_connected_components(fingerprints, max_distance)
    assert set(map(frozenset, components.values())) == set(map(frozenset, expected))
