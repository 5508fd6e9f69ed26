"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately would change the tokens at their boundaries, so the counts wouldn't add up to what a
model sees. Instead, each token is mapped to its character span, the spans are interval-joined with the sections, and a
token that overlaps several sections is allocated by one of these rules:

- ``first``, ``last``: to the section in which it starts or ends, respectively;
- ``majority``: to the section with the most of its characters, with ties going to the earlier one;
- ``proportional``: to each section in proportion to the character overlap.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
)
from tiktoken import Encoding

from cellarbook.llm.batches import (
    CHUNK_BYTES,
    bounded_slices,
    expand_ranges,
    make_list_array,
    lengths_to_offsets,
    broadcast_with_code,
    make_struct_array,
    sum_segments,
)
from cellarbook.operators.sizing import (
    set_default_arrow_batch_size,
    repartition_if_small,
)

ALLOCATION_RULES = ("first", "last", "majority", "proportional")

# Pre-tokenization regex of the common byte-level BPE vocabularies. Bytes are merged only within a matched piece.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COUNTS_SCHEMA = "n_tokens LONG, n_crossing LONG, sections ARRAY<STRUCT<start: LONG, end: LONG, tokens: DOUBLE>>"


def lines(text: Column | str) -> Column:
    """Split text into one section per line, keeping the line breaks."""
    return regexp_extract_all(text, lit(r"[^\n]*+\n|[^\n]++"), 0)


def sentences(text: Column | str) -> Column:
    """Split text into sections after each run of ``.``, ``!``, ``?`` or line breaks, keeping trailing whitespace."""
    return regexp_extract_all(text, lit(r"(?!\z)[^.!?\n]*+[.!?\n]*+\s*+"), 0)


def columns_to_sections(*columns: Column | str, separator: str = "\n") -> Column:
    """Build one section per column, each ending with ``separator``. A null value counts as an empty section."""
    return array(*(concat(column, lit(separator)) for column in columns))


def count_tokens(
    documents: DataFrame,
    sections: Column,
    ranks_path: str,
    *,
    rule: str = "majority",
    pattern: str = PIECE_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that cross a boundary) and ``sections``.

    ``sections`` is an array of the strings that make up the document, e.g. from ``lines``, ``sentences`` or
    ``columns_to_sections``. Each is returned as ``(start, end, tokens)``, with offsets in code points; the counts sum
    to ``n_tokens`` under every rule. ``ranks_path`` is a ``.tiktoken`` file, and ``pattern`` must leave no character
    unmatched. A token that contains only some bytes of a character spans the whole character.

    A null array has no sections, a null or empty section has no tokens, and documents are never truncated. Every row
    is returned, regardless of its id. Other columns are ignored, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    set_default_arrow_batch_size(documents.sparkSession)
    vocabulary = broadcast_with_code(
        documents.sparkSession, _Vocabulary(ranks_path, pattern)
    )

    def count_batch(batch: pa.Array) -> pa.Array:
        sizes = pc.binary_length(batch.flatten()).fill_null(0).to_numpy()
        sizes = sum_segments(
            sizes, lengths_to_offsets(batch.value_lengths().to_numpy()), np.int64
        )
        slices = bounded_slices(sizes, CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _count_batch_tokens(vocabulary.value, rule, batch[rows])
                for rows in slices
            ]
        )

    counts = arrow_udf(count_batch, _COUNTS_SCHEMA)(
        coalesce(sections, array()).cast("array<binary>")
    )
    doc_counts = repartition_if_small(documents).select(
        col("doc_id").cast("long"), counts.alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


class _Vocabulary:
    def __init__(self, ranks_path: str, pattern: str) -> None:
        entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._pattern = pattern
        self._built: dict[str, Encoding] = {}
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int32)
        self._sizes[list(self._ranks.values())] = [len(token) for token in self._ranks]

    def token_sizes(self, text: str) -> np.ndarray:
        """Return the byte length of each token in the text."""
        try:
            ids = self._encoding(self._pattern).encode_to_numpy(
                text, disallowed_special=()
            )
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces; `regex` has no such limit.
            pieces = regex.findall(self._pattern, text)
            ids = [
                token
                for piece in pieces
                for token in self._encoding("(?s).+").encode_ordinary(piece)
            ]
        return self._sizes[ids]

    def _encoding(self, pattern: str) -> Encoding:
        if pattern not in self._built:
            self._built[pattern] = Encoding(
                "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._built[pattern]


def _count_batch_tokens(
    vocabulary: _Vocabulary, rule: str, documents: pa.ListArray
) -> pa.StructArray:
    """Count tokens per section, concatenating the documents so that the batch needs only one interval join."""
    doc_sections = [
        [(section or b"").decode(errors="replace") for section in document]
        for document in documents.to_pylist()
    ]
    texts = ["".join(document) for document in doc_sections]
    token_sizes = [vocabulary.token_sizes(text) for text in texts]
    section_offsets = lengths_to_offsets(list(map(len, doc_sections)))
    token_offsets = lengths_to_offsets(list(map(len, token_sizes)))
    boundaries = lengths_to_offsets(
        [len(section) for document in doc_sections for section in document]
    )

    starts, stops = _character_spans(
        "".join(texts), lengths_to_offsets(np.concatenate(token_sizes))
    )
    first_sections = np.searchsorted(boundaries, starts, side="right") - 1
    last_sections = np.searchsorted(boundaries, stops) - 1
    is_crossing = first_sections < last_sections
    token_indices, section_indices = expand_ranges(
        first_sections[is_crossing], last_sections[is_crossing] + 1
    )
    overlaps = np.minimum(
        stops[is_crossing][token_indices], boundaries[section_indices + 1]
    )
    overlaps -= np.maximum(
        starts[is_crossing][token_indices], boundaries[section_indices]
    )
    counts = np.bincount(
        first_sections[~is_crossing], minlength=len(boundaries) - 1
    ).astype(float)
    np.add.at(counts, section_indices, _allocate_tokens(rule, token_indices, overlaps))

    doc_starts = np.repeat(boundaries[section_offsets[:-1]], np.diff(section_offsets))
    return make_struct_array(
        n_tokens=np.diff(token_offsets),
        n_crossing=sum_segments(is_crossing, token_offsets, np.int64),
        sections=make_list_array(
            section_offsets,
            make_struct_array(
                start=boundaries[:-1] - doc_starts,
                end=boundaries[1:] - doc_starts,
                tokens=counts,
            ),
        ),
    )


def _character_spans(
    text: str, byte_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continuations = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
    )
    starts = byte_offsets[:-1]
    stops = byte_offsets[1:]
    return starts - np.searchsorted(
        continuations, starts, side="right"
    ), stops - np.searchsorted(continuations, stops)


def _allocate_tokens(
    rule: str, token_indices: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Return the weight of each (token, section) pair. A token's pairs must be adjacent and in section order."""
    if rule == "proportional":
        return overlaps / np.bincount(token_indices, overlaps)[token_indices]
    pair_indices = np.arange(len(token_indices))
    priority_order = np.lexsort(
        (
            {"first": pair_indices, "last": -pair_indices, "majority": -overlaps}[rule],
            token_indices,
        )
    )
    weights = np.zeros(len(token_indices))
    weights[priority_order[np.diff(token_indices, prepend=-1) > 0]] = 1.0
    return weights
