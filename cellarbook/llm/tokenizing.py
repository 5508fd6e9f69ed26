"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cellarbook.llm.batches import byte_lengths, make_list_array, lengths_to_offsets

# When the cache exceeds this many distinct words, all words not in the current batch are evicted.
WORD_CACHE_SIZE = 1_000_000

_TEXTS_PER_CALL = 500
_ID_LIST_TYPE = pa.list_(pa.uint32())
_BYTES = np.arange(256)
_WHITESPACE = np.isin(_BYTES, list(b" \n"))
_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PUNCTUATION = np.isin(_BYTES, list(b".,"))
# Excludes the UTF-8 lead byte of every Unicode whitespace character.
_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = " It's  one of the\n\nfew, e.g. in New York.\r\n \u0301ΟΔΟΣ Σ \u00a0 3,5 x\u00a0  y\t日本 語 end... \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class Encoder:
    """Produces the same token ids as running the tokenizer on each full text, without adding special tokens.

    Most tokenizers never emit a token that crosses a word boundary. A text's ids are then the concatenation of its
    words' ids, so each distinct word is encoded once and cached, which is several times faster. If this changes the
    ids of an edge-case probe text, the encoder falls back to encoding full texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)
        added_token_texts = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([_PROBE_TEXT, *added_token_texts], pa.binary())
        self.word_by_word = self._encode_words(probe_texts).equals(
            self._encode_each(probe_texts)
        )

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            self._encode_words(texts) if self.word_by_word else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded)

    def _encode_words(self, texts: pa.BinaryArray) -> pa.ListArray:
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return make_list_array(
            ids_per_word.offsets.to_numpy()[word_offsets], ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding and caching any cache misses.

        Cached words are looked up in the smaller set of requested words, which keeps the hash table small.
        """
        request_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        misses = np.setdiff1d(
            np.arange(len(distinct_words)), request_indices[hits], assume_unique=True
        )
        new_words = distinct_words.take(misses)
        new_ids = self._encode_each(new_words)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids]).take(
            np.argsort(np.append(request_indices[hits], misses))
        )
        if len(self._words) + len(misses) > WORD_CACHE_SIZE:
            self._words, self._ids = distinct_words, ids
        else:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        # Each copy of the growing cache is slightly larger than the last, so the memory pool would retain them all.
        pa.default_memory_pool().release_unused()
        return ids


def _split_into_words(texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning the words and the index of each text's first word.

    A word includes the whitespace character that precedes it.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(byte_lengths(texts))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _WHITESPACE[data[:-1]] & _NEVER_SPACE[data[1:]]
    is_boundary[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)
