"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by their first few bytes. It is slow on long common prefixes, so each group
that is still tied at that depth is sorted with a blind trie, which compares each suffix in full only once.
"""

from collections.abc import Iterator

import numpy as np

# A quicksort key is seven bytes of text plus a length byte that records how many of them belong to the suffix.
KEY_BYTES = 7
SHALLOW_DEPTH = 3 * KEY_BYTES

_KEY_MASKS = np.array(
    [((1 << 8 * size) - 1) << 8 * (8 - size) for size in range(KEY_BYTES + 1)],
    np.uint64,
)


def sort_suffixes(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:stop]`` lexicographically.

    Returns their indices in sorted order, and each string's longest common prefix (LCP) length with its predecessor.
    """
    padded = data + bytes(SHALLOW_DEPTH)
    order, is_group_start = _multikey_quicksort(padded, starts, stops)
    starts, stops = starts[order], stops[order]
    lcp = _shallow_lcp_lengths(padded, starts, stops)
    group_offsets = np.append(np.flatnonzero(is_group_start), len(order))
    has_ties = np.diff(group_offsets) > 1
    suffixes = [
        data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    deep_order = list(range(len(order)))
    lcp = lcp.tolist()
    for start, stop in zip(
        group_offsets[:-1][has_ties].tolist(), group_offsets[1:][has_ties].tolist()
    ):
        group = suffixes[start:stop]
        for rank, (index, length) in enumerate(
            _walk(_build_blind_trie(group), group, lcp[start]), start=start
        ):
            deep_order[rank], lcp[rank] = start + index, length
    return order[deep_order], np.array(lcp, np.int64)


def _multikey_quicksort(
    padded: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort to ``SHALLOW_DEPTH`` and flag where each tie group starts. Each pass partitions all unsorted groups."""
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    depth = np.zeros(len(starts), np.int64)
    active, is_group_start = order.copy(), order == 0
    while len(active):
        indices = order[active]
        group_starts = np.flatnonzero(is_group_start[active])
        group_ids = np.cumsum(is_group_start[active]) - 1
        positions = np.minimum(starts[indices] + depth[indices], stops[indices])
        sizes = np.minimum(stops[indices] - positions, KEY_BYTES)
        keys = windows[positions] & _KEY_MASKS[sizes] | sizes.astype(np.uint64)
        pivots = keys[
            group_starts + rng.integers(np.diff(group_starts, append=len(active)))
        ][group_ids]
        depth[indices[keys == pivots]] += KEY_BYTES
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        indices = indices[permutation]
        partition_ids = partition_ids[permutation]
        order[active], is_group_start[active] = (
            indices,
            np.diff(partition_ids, prepend=-1) > 0,
        )
        active = active[
            (np.bincount(partition_ids)[partition_ids] > 1)
            & (depth[indices] < SHALLOW_DEPTH)
        ]
    return order, is_group_start


def _shallow_lcp_lengths(
    padded: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(padded, np.uint8), SHALLOW_DEPTH
    )[starts]
    lengths = stops - starts
    lcp = np.zeros(len(starts), np.int64)
    match_lengths = np.logical_and.accumulate(
        prefixes[1:] == prefixes[:-1], axis=1
    ).sum(axis=1)
    lcp[1:] = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return lcp


def _build_blind_trie(suffixes: list[bytes]) -> tuple | list:
    """Build a blind trie over the suffixes.

    An internal node is ``(depth, children keyed by their byte at that depth)``. A leaf lists indices of equal suffixes.
    """
    root = {b"": [0]}
    for index, suffix in enumerate(suffixes[1:], start=1):
        node = root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = suffixes[node[0]]
        if nearest == suffix:
            node.append(index)
            continue
        depth = _common_prefix_length(suffix, nearest)
        siblings, edge = root, b""
        while isinstance(node := siblings[edge], tuple) and node[0] < depth:
            siblings = node[1]
            edge = suffix[node[0] : node[0] + 1]
        if isinstance(node, list) or node[0] > depth:
            node = siblings[edge] = (depth, {nearest[depth : depth + 1]: node})
        node[1][suffix[depth : depth + 1]] = [index]
    return root[b""]


def _walk(
    trie: tuple | list, suffixes: list[bytes], lcp: int
) -> Iterator[tuple[int, int]]:
    """Yield the index of each suffix in sorted order, along with its LCP length with the previous suffix."""
    stack = [(trie, lcp)]
    while stack:
        node, lcp = stack.pop()
        while isinstance(node, tuple):
            depth, children = node
            *remaining_edges, first_edge = sorted(children, reverse=True)
            stack += [(children[edge], depth) for edge in remaining_edges]
            node = children[first_edge]
        for index in node:
            yield index, lcp
            lcp = len(suffixes[index])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
