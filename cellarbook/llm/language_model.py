"""Byte-trigram model that scores the likelihood of a text in each language."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    when,
    xxhash64,
)

from cellarbook.llm.batches import (
    CHUNK_BYTES,
    bounded_slices,
    byte_lengths,
    make_list_array,
    make_struct_array,
    sum_segments,
    text_bytes,
)
from cellarbook.llm.words import ALPHABETIC, SPACE, Words
from cellarbook.operators.ranking import top_per_group

UNDETERMINED = "und"

BUCKET_BITS = 16
# Each language takes 256 KiB, so this bounds the data collected and broadcast.
MAX_LANGUAGES = 256
# Fraction of a language's trigrams modelled as uniform noise, such as those from names.
NOISE = 0.05
# Each byte appears in three trigrams. Treating them as independent would make predictions overconfident.
TRIGRAM_WEIGHT = 1 / 3


def language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if there is none."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]+)", 1)
    return when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    # Log-likelihood ratio per language and trigram bucket, relative to a uniform distribution.
    log_ratios: np.ndarray

    def weigh(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return each text's ``has_words`` flag and ``likelihoods`` for each language and ``und``, scaled to max 1."""
        buckets, offsets = _hash_trigrams(texts)
        scores = [
            sum_segments(ratios[buckets], offsets, np.float64)
            for ratios in self.log_ratios
        ]
        log_likelihoods = TRIGRAM_WEIGHT * np.column_stack(
            [*scores, np.zeros(len(texts))]
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        likelihood_lists = make_list_array(
            np.arange(len(texts) + 1) * likelihoods.shape[1], likelihoods.ravel()
        )
        return make_struct_array(
            has_words=np.diff(offsets) > 0, likelihoods=likelihood_lists
        )


def fit_language_model(
    training_df: DataFrame, *, texts_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``texts_per_language`` distinct texts by hash.

    Rows missing a text or language are ignored, and duplicates count once. Empty input gives a model with no languages.
    """
    valid_df = training_df.select(language_code("lang").alias("lang"), "text").dropna()
    distinct_counts = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(distinct_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    languages = tuple(sorted(text_counts))
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    if languages:
        partial_counts = _sample_texts(
            valid_df, text_counts, texts_per_language
        ).mapInArrow(_count_trigrams, "lang STRING, bucket LONG, n LONG")
        totals = (
            partial_counts.groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        language_indices = pc.index_in(totals["lang"], value_set=pa.array(languages))
        counts[language_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        languages,
        np.log((1 - NOISE) * frequencies * (1 << BUCKET_BITS) + NOISE).astype(
            np.float32
        ),
    )


def _sample_texts(df: DataFrame, text_counts: dict[str, int], limit: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, prefiltering by hash to keep the shuffle small."""
    unit_hash = xxhash64("text") / 2.0**64 + 0.5
    rates = map_from_arrays(
        lit(list(text_counts)),
        lit([2 * limit / count for count in text_counts.values()]),
    )
    candidates = (
        df.select("lang", text_bytes("text").alias("text"))
        .filter(unit_hash < rates[col("lang")])
        .distinct()
    )
    return top_per_group(candidates, ["lang"], [unit_hash], limit)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in bounded_slices(byte_lengths(texts), CHUNK_BYTES):
                counts[language.as_py()] += np.bincount(
                    _hash_trigrams(texts[chunk])[0], minlength=1 << BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": bucket_counts[buckets],
            }
        )


def _hash_trigrams(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte of each word, and each text's offset into them."""
    lowercase_texts = [
        text.decode(errors="replace").lower() for text in texts.to_pylist()
    ]
    words = Words(pa.array(lowercase_texts, pa.binary()), ALPHABETIC)
    padded = np.pad(words.data, 1, constant_values=SPACE).astype(np.uint32)
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[words.data != SPACE]
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
    return buckets.astype(np.intp), words.offsets[words.firsts] - words.firsts
