"""Finding and hashing the words of Arrow text columns, a few megabytes at a time.

A text column is one byte buffer with offsets.  Words are found with a table of
word bytes and hashed with prefix sums, so the cost is a few numpy passes over
the bytes and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Words between ASCII white space (space, and tab to carriage return).
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Words of ASCII letters and digits and every byte outside ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE = np.random.default_rng(20240501).integers(0, 2**64, 256, dtype=np.uint64)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective 64-bit finalizer; different salts give independent-looking hashes."""
    h = h ^ np.uint64(salt * 0xD1B54A32D192ED03 % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and shared by a process."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive texts: byte range in ``data``, row and 64-bit hash.

    ``first[i]`` is the index of the first word of row ``i`` (one more entry
    than rows), so row ``i`` owns words ``first[i]:first[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of any byte ranges given by ``start`` and ``end``."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        down = _Powers.upto(len(self.data))[1]
        return mix((self.sums[end] - self.sums[start]) * down[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without copying; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at.astype(np.int64) - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, end row, bytes, offsets.

    A text longer than ``size`` is a run of its own, still whole.
    """
    data, at = text_bytes(texts)
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, side="right")) - 1)
        yield low, high, data[at[low] : at[high]], at[low : high + 1] - at[low]
        low = high


def find_words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """The words of the texts ``data[at[i]:at[i + 1]]``; a word never spans two texts."""
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = word_bytes[data]
    before = np.zeros(n, dtype=bool)
    after = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    after[:-1] = inside[1:]
    before[at[:-1][at[:-1] < n]] = False
    after[at[1:][at[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _Powers.upto(n)[0][:n], out=sums[1:])
    return Words(data, start, end, row, first, sums)


def hash_text(text: str) -> int:
    """The hash that ``find_words`` gives a word spelled ``text``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    found = find_words(data, np.array([0, len(data)]), np.ones(256, dtype=bool), lower=False)
    return int(found.hashes()[0])
