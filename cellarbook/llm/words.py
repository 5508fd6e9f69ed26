"""Vectorized word splitting for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarbook.llm.batches import byte_lengths, lengths_to_offsets

SPACE = ord(" ")


def _make_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Word character classes. Non-ASCII characters count as word characters in all of them.
NON_SPACE = _make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = _make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
ALPHABETIC = _make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``source`` holds the texts, each followed by a space, with word ``i`` starting at ``starts[i]``. ``data``
    holds the lowercased words, each followed by one space, with word ``i`` starting at ``offsets[i]``.
    Text ``t`` contains the words from ``firsts[t]`` to ``firsts[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.BinaryArray, translation_table: bytes) -> None:
        self.source = b" ".join([*texts.to_pylist(), b""])
        normalized = np.frombuffer(self.source.translate(translation_table), np.uint8)
        keep_mask = normalized != SPACE
        self.starts, stops = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[stops] = True
        self.data = normalized[keep_mask]
        self.offsets = lengths_to_offsets(stops - self.starts + 1)
        self.firsts = np.searchsorted(
            self.starts, lengths_to_offsets(byte_lengths(texts) + 1)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def vocabulary(self) -> pa.Array:
        return self._as_array().unique()

    def codes(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self._as_array(), value_set=vocabulary).fill_null(-1).to_numpy()
        )

    def _as_array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
