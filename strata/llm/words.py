"""Words, lines and their hashes for whole Arrow batches of texts.

Texts are handled as the UTF-8 bytes of their Arrow column.  One running sum
of byte codes times powers of an odd number gives the 64-bit hash of any
stretch of bytes by a subtraction and a multiplication, so all words and lines
of a batch are hashed without a loop over them.  The same running sum over
word hashes gives the hash of every window of consecutive words.

A word is a run of characters other than space and the controls 9 to 13.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19  # texts are worked on in blocks of about this size

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * min(len(self.up), BLOCK_BYTES))
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0xD1342543DE82EF95)
_WORD_POWERS = {0: _Powers(0xAF251AF3B0F025B5), 1: _Powers(0x2545F4914F6CDD1D)}


def _running_sum(codes: np.ndarray, powers: np.ndarray) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers, out=out[1:])
    return out


@dataclass
class Block:
    """Consecutive texts of a column: ``data`` holds their bytes, text ``i`` at ``offsets[i]:offsets[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        return _running_sum(_BYTE_CODES[self.data], _BYTE_POWERS(len(self.data) + 1)[0][:-1])

    def hash_stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes ``start:end`` of each stretch."""
        down = _BYTE_POWERS(len(self.data) + 1)[1]
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word, in order."""
        inside = ~_SEPARATOR[self.data]
        text_start = np.zeros(len(self.data) + 1, bool)
        text_start[self.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        start = np.flatnonzero(inside & (~before | text_start[:-1]))
        end = np.flatnonzero(inside & (~after | text_start[1:])) + 1
        return start, end

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words of text ``i`` are numbers ``word_offsets[i]`` to ``word_offsets[i + 1]``."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hash_stretches(*self.word_bounds)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start byte, end byte and text number of every ``\\n``-separated line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        end = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        return start, end, np.repeat(np.arange(len(self)), np.diff(np.searchsorted(breaks, self.offsets)) + 1)


def range_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray, variant: int = 0) -> np.ndarray:
    """Hash of the word hashes ``start:end`` of each range; the two variants are independent."""
    up, down = _WORD_POWERS[variant](len(words) + 1)
    sums = _running_sum(words, up[:-1])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, variant: int = 0) -> np.ndarray:
    """Hash of each window of ``size`` consecutive word hashes."""
    start = np.arange(max(len(words) - size + 1, 0))
    return range_hashes(words, start, start + size, variant)


def inside_texts(word_offsets: np.ndarray, size: int) -> np.ndarray:
    """For each window of a block, whether all its words belong to one text."""
    n = max(int(word_offsets[-1]) - size + 1, 0)
    text = np.repeat(np.arange(len(word_offsets) - 1), np.diff(word_offsets))
    return text[:n] == text[size - 1 :] if n else np.zeros(0, bool)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole texts; one longer text forms its own block."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop
