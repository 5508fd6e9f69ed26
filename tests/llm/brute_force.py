"""Brute-force reference implementations of the jobs with exact results. Each takes a data directory."""

import hashlib
import itertools
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cellarbook.llm.tokenizing import tokenizer_file
from tests.support.tables import read_rows

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NON_SPACE = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None, pattern: str = ALPHANUMERIC) -> list[str]:
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def documents(data_dir: str) -> list[tuple[int | None, str]]:
    return [
        (row["doc_id"], row["text"] or "") for row in read_rows(data_dir, "documents")
    ]


def token_files(data_dir: str) -> Iterator[tuple]:
    return encode(documents(data_dir))


def encode(rows: Iterable[tuple[int | None, str]]) -> Iterator[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is not None,
            row[0],
            xxh64_intdigest(row[1].encode(), 42) ^ 1 << 63,
        )

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    offset = 0
    for doc_id, text in sorted(rows, key=sort_key):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        offset += len(token_ids)


def license_labels(data_dir: str) -> Iterator[tuple]:
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    for doc_id, text in documents(data_dir):
        words = split_words(text)
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


def remove_repeated_spans(
    texts: list[bytes], length: int
) -> Iterator[tuple[list[tuple[int, int]], bytes]]:
    """Yield the removed spans and the remaining bytes for each text."""
    window_hashes = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    occurrences = Counter(itertools.chain(*window_hashes))
    for text, hashes in zip(texts, window_hashes):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if occurrences[window_hash] > 1:
                mask[start : start + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining


def repeated_passages(data_dir: str) -> Iterator[tuple]:
    rows = [(doc_id, text.encode()) for doc_id, text in documents(data_dir)]
    for (doc_id, text), (spans, remaining) in zip(
        rows, remove_repeated_spans([text for _, text in rows], 200)
    ):
        yield doc_id, len(text), len(text) - len(remaining), len(spans), sha256(
            remaining
        )


def targets(sizes: dict, weights: dict, share: float, max_epochs: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = share * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped and weight > 0
        }
        quotas = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in quotas
            if quotas[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0.0) | capped | quotas
        capped |= newly_capped


def source_mix(data_dir: str) -> Iterator[tuple]:
    table = read_rows(data_dir, "documents")
    rows = [
        (row["doc_id"], len(split_words(row["text"], NON_SPACE)), row["source"])
        for row in table
    ]
    sizes = defaultdict(int)
    for _, size, source in rows:
        sizes[source] += size
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([3, 1, 2]),
        )
    )
    target_sizes = targets(sizes, weights, 1.5, 2.0)
    return (
        (doc_id, size, sizes[source], target_sizes[source])
        for doc_id, size, source in rows
    )


def secret_spans(data_dir: str) -> Iterator[tuple]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment, 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    for doc_id, text in documents(data_dir):
        matches = {
            kind: [
                match.span()
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in rules.items()
        }
        spans = sorted(
            (start, n, f"{kind}:{start}:{end}")
            for n, kind in enumerate(matches)
            for start, end in matches[kind]
        )
        yield doc_id, *map(len, matches.values()), sha256(
            ",".join(span for *_, span in spans)
        )


def simhash(text: str | None, shingle_words: int = 4) -> int:
    words = split_words(text, NON_SPACE)
    shingles = [
        words[i : i + shingle_words]
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(
    fingerprints: Iterable[int], max_distance: int = 4
) -> list[set[int]]:
    groups: list[set[int]] = []
    for node in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any((node ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return groups


def near_duplicates(data_dir: str) -> Iterator[tuple]:
    rows = [(doc_id, simhash(text)) for doc_id, text in documents(data_dir)]
    for component in find_connected_components(fingerprint for _, fingerprint in rows):
        members = [row for row in rows if row[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        )


def paragraph_hash(text: str) -> str:
    hashes = [
        hashlib.shake_128(line.strip()).digest(64)
        for line in text.encode().split(b"\n")
        if line.strip()
    ]
    vectors = [struct.unpack("64b", digest) for digest in hashes]
    return "".join(
        f"{sum(2 * vector[dim] + 1 for vector in vectors) % 2**32:08x}"
        for dim in range(64)
    )


def paragraph_fingerprints(data_dir: str) -> Iterator[tuple]:
    return ((doc_id, paragraph_hash(text)) for doc_id, text in documents(data_dir))


def benchmark_contamination(data_dir: str) -> Iterator[tuple]:
    ngram_index = defaultdict(set)
    for item in read_rows(data_dir, "benchmark"):
        words = split_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item["item_id"])
    for doc_id, text in documents(data_dir):
        words = split_words(text)
        hits = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hits.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        yield doc_id, len(words), len(hits), len(item_ids), sha256(
            ",".join(sorted(map(str, item_ids)))
        ), bool(hits)
