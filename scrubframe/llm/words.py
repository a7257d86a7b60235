"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts arrive from Spark as Arrow arrays. They are handled in blocks of a few
megabytes, so memory follows the block and the longest text, never the task.
A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
#: What Python needs for an entry of a cache besides its content: two objects and their place in the table.
ENTRY_BYTES = 160
WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E6C63D0876A9A47)
_powers: dict[int, np.ndarray] = {}


class RecentlyUsed:
    """Results by key, as a cache that keeps what is in use.

    It has two halves. When the newer one is full it becomes the older one, whose results move
    back as they are asked for; what is not asked for again is forgotten with it.
    """

    def __init__(self, limit: int):
        self.limit, self.size = limit, 0
        self.new: dict = {}
        self.old: dict = {}

    def missing(self, keys: set) -> set:
        """Those of the keys that have no result; all others can be read until the next call."""
        if self.size > self.limit:
            self.old, self.new, self.size = self.new, {}, 0
        unknown = keys - self.new.keys()
        again = unknown & self.old.keys()
        self.update((key, self.old[key]) for key in again)
        return unknown - again

    def update(self, results: Iterable[tuple[str | bytes, bytes]]) -> None:
        """Add results; the limit is in bytes of keys and results, with what Python needs for each."""
        for key, result in results:
            self.new[key] = result
            self.size += len(key) + len(result) + ENTRY_BYTES

    def __getitem__(self, key: str | bytes) -> bytes:
        return self.new[key]


class Words(NamedTuple):
    """Bytes of a block of texts, and where its words start and end in them.

    Words ``first[i]`` up to ``first[i + 1]`` are those of text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts together stay near ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = _lengths(batch.column(column))
    block = np.cumsum(sizes) // limit
    edges = np.flatnonzero(np.diff(block)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts, and the offset of each text; NULL counts as empty."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(_buffers(texts)[1])


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z. ``separators`` tells for each byte if it stands between words."""
    data, offsets = _buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64; the longest table so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of bytes, alike for equal slices anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_inverse(_BASE), len(data))[starts])


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_slices(words.data, words.starts, words.ends)


def hash_windows(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes.

    Runs that cross from one text into the next are included; the caller skips them.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    base = np.uint64(int(_BASE) ^ (seed << 3))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(seed)) * _power(base, len(hashes)), out=sums[1:])
    count = len(hashes) - length + 1
    return mix((sums[length:] - sums[:count]) * _power(_inverse(base), len(hashes))[:count])
