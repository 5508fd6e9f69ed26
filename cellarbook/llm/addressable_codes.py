"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value. A continuation bitmap marks the values with more bits, level 1
stores the next bits of only those values, and so on. A value's index in the next level is the number of set bits
before its own, which a rank directory provides in constant time. This allows random access to any value without
decoding its neighbours.

Layout (little-endian, packed least significant bit first)::

    levels: u32, then per level (count: u32, width: u32), then per level:
        chunks       count * width bits
        bitmap       count bits                                   (omitted in the last level)
        directory    u32 per 512-bit block: preceding set bits    (omitted in the last level)
"""

from collections.abc import Callable

import numpy as np

RANK_BLOCK_BITS = 512
MAX_LEVELS = 4

_U32 = np.dtype("<u4")
_BITS_PER_FLAG = 1 + 32 / RANK_BLOCK_BITS


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 values using the chunk widths that give the smallest output."""
    remaining = values.astype(_U32)
    widths = find_optimal_widths(remaining)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [len(remaining), width]
        body.append(_pack_bits(remaining, width))
        if level < len(widths):
            remaining = remaining >> width
            has_more = remaining > 0
            block_counts = np.add.reduceat(
                has_more, np.arange(0, len(remaining), RANK_BLOCK_BITS), dtype=np.int64
            )
            body += [
                np.packbits(has_more, bitorder="little"),
                (np.cumsum(block_counts) - block_counts).astype(_U32),
            ]
            remaining = remaining[has_more]
    return b"".join(part.tobytes() for part in [np.array(header, _U32), *body])


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Use dynamic programming to find the most compact chunk widths for at most ``MAX_LEVELS`` levels."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    count_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best = [
        (count_at_bit[bit] * (max_bits - bit), [max_bits - bit])
        for bit in range(max_bits)
    ]
    for _ in range(MAX_LEVELS - 1):
        for bit in range(max_bits):
            for split in range(bit + 1, max_bits):
                cost, widths = best[split]
                best[bit] = min(
                    best[bit],
                    (
                        cost + count_at_bit[bit] * (split - bit + _BITS_PER_FLAG),
                        [split - bit, *widths],
                    ),
                )
    return best[0][1]


class Reader:
    """Random-access reader for encoded values starting at ``offset``. Fetches bytes with ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at = read_at
        num_levels = int.from_bytes(read_at(4, offset), "little")
        self._levels = []
        chunks_offset = offset + 4 + 8 * num_levels
        for count, width in (
            np.frombuffer(read_at(8 * num_levels, offset + 4), _U32)
            .reshape(-1, 2)
            .tolist()
        ):
            bitmap_offset = chunks_offset + _bits_to_bytes(count * width)
            directory_offset = bitmap_offset + _bits_to_bytes(count)
            self._levels.append((width, chunks_offset, bitmap_offset, directory_offset))
            chunks_offset = directory_offset + 4 * -(-count // RANK_BLOCK_BITS)

    def read(self, start: int, count: int, level: int = 0) -> np.ndarray:
        """Decode ``count`` values starting at index ``start``. Read overhead is under 80 bytes per level."""
        if count == 0:
            return np.zeros(0, _U32)
        width, chunks_offset, bitmap_offset, directory_offset = self._levels[level]
        values = self._chunks(chunks_offset, width, start, count)
        if level + 1 < len(self._levels):
            block, first_bit = divmod(start, RANK_BLOCK_BITS)
            packed = self._read_at(
                _bits_to_bytes(first_bit + count),
                bitmap_offset + block * RANK_BLOCK_BITS // 8,
            )
            flags = np.unpackbits(
                np.frombuffer(packed, np.uint8),
                count=first_bit + count,
                bitorder="little",
            ).view(bool)
            rank = int.from_bytes(
                self._read_at(4, directory_offset + 4 * block), "little"
            ) + int(flags[:first_bit].sum())
            continuation_indices = np.flatnonzero(flags[first_bit:])
            values[continuation_indices] |= (
                self.read(rank, len(continuation_indices), level + 1) << width
            )
        return values

    def _chunks(self, offset: int, width: int, start: int, count: int) -> np.ndarray:
        first_byte, first_bit = divmod(start * width, 8)
        packed = self._read_at(
            _bits_to_bytes(first_bit + count * width), offset + first_byte
        )
        overlapping_words = np.ndarray(len(packed), "<i8", packed + bytes(7), strides=1)
        bit_offsets = np.arange(first_bit, first_bit + count * width, width)
        return (
            overlapping_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
        ).astype(_U32)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"
    )
    return np.packbits(bits, bitorder="little")


def _bits_to_bytes(num_bits: int) -> int:
    return (num_bits + 7) // 8
