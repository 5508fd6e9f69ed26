"""Detect license statements with an exact set-similarity join between sentences and templates.

A sentence matches a template if it contains a given fraction of the template's distinct words, so a notice is detected
even if it is rewrapped, reordered or slightly reworded. The join follows PPJoin (Xiao et al., 2008). Tokens are sorted
by ascending sentence frequency across the corpus, and three lossless filters prune candidates before the exact overlap
is computed:

- prefix: a match must contain one of the template's rarest tokens, since only a limited number may be missing;
- length: the sentence must have at least as many tokens as the minimum overlap;
- position: both sides must have enough tokens remaining from their first common token onward.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from cellarbook.llm.batches import (
    make_list_array,
    group_values_by_row,
    map_texts,
    make_struct_array,
)
from cellarbook.llm.documents import select_ids_and_texts
from cellarbook.llm.license_texts import PHRASES, TEMPLATES
from cellarbook.llm.words import ALPHANUMERIC, SPACE, Words
from cellarbook.sources.scratch import stage

# Cap the size of the template index because it is broadcast.
MAX_INDEX_ENTRIES = 2_000_000

_SCAN_SCHEMA = (
    "n_words LONG, places ARRAY<STRUCT<word: LONG, label: STRING>>, "
    "sentences ARRAY<STRUCT<first_word: INT, n_words: INT, tokens: ARRAY<INT>>>"
)
_INDEX_SCHEMA = (
    "token INT, template_left INT, needed INT, template ARRAY<INT>, label STRING"
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, exact phrase positions (``places``) and template ``matches`` for each row.

    Each entry in ``places`` is ``(word, label)``, with a zero-based word index. Each match holds the sentence's
    ``first_word`` and ``n_words``, the template's ``label``, and a ``containment`` of at least ``threshold``. Words are
    runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A sentence ends at an empty line, or at
    ``.``, ``!`` or ``?`` followed by whitespace.

    Null and empty texts produce empty lists, and long texts are not truncated. Tied templates are all listed. Every
    row is returned regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    lexicon = _Lexicon(templates, phrases)
    scans = select_ids_and_texts(documents).select(
        "doc_id", map_texts("text", lexicon.scan, _SCAN_SCHEMA).alias("scan")
    )
    scanned = stage(
        scans.select(monotonically_increasing_id().alias("row"), "doc_id", "scan.*")
    )
    tokens = scanned.select("row", inline("sentences")).withColumn(
        "token", explode("tokens")
    )

    # Count only lexicon tokens: no others can overlap with a template, and their number doesn't grow with the corpus.
    token_counts = dict(tokens.groupBy("token").count().collect())
    tokens_by_frequency = sorted(
        range(lexicon.size), key=lambda token: token_counts.get(token, 0)
    )
    ranks = np.argsort(tokens_by_frequency).tolist()
    index = _build_prefix_index(
        documents.sparkSession, lexicon.templates, ranks, threshold
    )

    match = struct("first_word", "n_words", "label", "containment")
    matches = (
        _join_by_containment(tokens, index, ranks)
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    joined = scanned.join(matches, "row", "left")
    return joined.select(
        "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: list[tuple[str, set[int]]],
    ranks: list[int],
    threshold: float,
) -> DataFrame:
    """Build a broadcast index with one row per template prefix token. A match must contain one of these tokens."""
    rows = []
    for label, tokens in templates:
        ordered = sorted(tokens, key=ranks.__getitem__)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ordered))
        prefix = ordered[: len(ordered) - min_overlap + 1]
        rows += [
            (token, len(ordered) - pos, min_overlap, ordered, label)
            for pos, token in enumerate(prefix)
        ]
    if sum(len(row[3]) for row in rows) > MAX_INDEX_ENTRIES:
        raise ValueError(
            "Too many or too long templates for one scan; give them sentence by sentence, or in parts"
        )
    return broadcast(spark.createDataFrame(rows, _INDEX_SCHEMA))


def _join_by_containment(
    tokens: DataFrame, index: DataFrame, ranks: list[int]
) -> DataFrame:
    """Return one row per sentence-template pair that meets the minimum overlap, with its ``containment``."""
    token_ranks = lit(np.array(ranks, np.int32))

    def at_or_after_join_token(token: Column) -> Column:
        return token_ranks[token] >= token_ranks[col("token")]

    min_overlap = col("needed")
    overlap = array_intersect("tokens", "template")
    length_filter = size("tokens") >= min_overlap
    position_filter = (
        least(size(F.filter("tokens", at_or_after_join_token)), "template_left")
        >= min_overlap
    )
    is_first_common_token = forall(overlap, at_or_after_join_token)
    pairs = tokens.join(index, "token").filter(
        length_filter & position_filter & is_first_common_token
    )
    return pairs.filter(size(overlap) >= min_overlap).withColumn(
        "containment", size(overlap) / size("template")
    )


class _Lexicon:
    """Assigns token ids to the words in templates and phrases, and encodes texts with those ids."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], phrases: Mapping[str, str]
    ) -> None:
        labelled = [
            (label, text) for label, texts in templates.items() for text in texts
        ]
        words = Words(
            pa.array([*phrases, *(text for _, text in labelled)], pa.binary()),
            ALPHANUMERIC,
        )
        if not words.counts().all():
            raise ValueError("Every phrase and template needs a word")
        self._vocabulary = words.vocabulary()
        self._phrase_labels = pa.array(phrases.values(), pa.string())
        encoded = np.split(words.codes(self._vocabulary), words.firsts[1:-1])
        self._phrases = encoded[: len(phrases)]
        self.templates = [
            (label, set(ids.tolist()))
            for (label, _), ids in zip(labelled, encoded[len(phrases) :])
        ]
        self.size = len(self._vocabulary)

    def scan(self, texts: pa.BinaryArray) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        token_ids = words.codes(self._vocabulary)
        return make_struct_array(
            n_words=words.counts(),
            places=self._places(words, token_ids),
            sentences=_encode_sentences(words, token_ids),
        )

    def _places(self, words: Words, token_ids: np.ndarray) -> pa.ListArray:
        hits = [np.zeros(0, np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(token_ids == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.firsts[words.text_of(starts) + 1]
            ]
            hits.append(
                starts[
                    (token_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                        axis=1
                    )
                ]
                << 32
                | phrase_id
            )
        starts, phrase_ids = np.divmod(np.sort(np.concatenate(hits)), 1 << 32)
        rows = words.text_of(starts)
        positions = make_struct_array(
            word=starts - words.firsts[rows], label=self._phrase_labels.take(phrase_ids)
        )
        return group_values_by_row(rows, len(words.counts()), positions)


def _encode_sentences(words: Words, token_ids: np.ndarray) -> pa.ListArray:
    """Return each text's sentences that contain an in-vocabulary word, with their distinct token ids."""
    source = np.frombuffer(words.source + b" ", np.uint8)
    first = source[:-2]
    second = source[1:-1]
    third = source[2:]
    terminators = ((first == ord(".")) | (first == ord("!")) | (first == ord("?"))) & (
        second <= SPACE
    )
    empty_lines = (first == ord("\n")) & (
        (second == ord("\n")) | (second == ord("\r")) & (third == ord("\n"))
    )
    boundaries = np.union1d(
        words.firsts,
        np.searchsorted(words.starts, np.flatnonzero(terminators | empty_lines)),
    )

    token_positions = np.flatnonzero(token_ids >= 0)
    word_sentence_ids = np.searchsorted(boundaries, token_positions, side="right") - 1
    sentence_ids, tokens = np.divmod(
        np.unique(word_sentence_ids << 32 | token_ids[token_positions]), 1 << 32
    )
    offsets = np.flatnonzero(np.diff(sentence_ids, prepend=-1))
    starts = boundaries[sentence_ids[offsets]]
    stops = boundaries[sentence_ids[offsets] + 1]
    rows = words.text_of(starts)
    sentences = make_struct_array(
        first_word=(starts - words.firsts[rows]).astype(np.int32),
        n_words=(stops - starts).astype(np.int32),
        tokens=make_list_array(
            np.append(offsets, len(tokens)), tokens.astype(np.int32)
        ),
    )
    return group_values_by_row(rows, len(words.counts()), sentences)
