"""64-bit hashes of the words of many texts at once.

A column of texts is one run of bytes, so numpy hashes all words of a batch
without a Python object for any of them. Hashes are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts hashed at a time; needs about 50 times as much memory

_random = np.random.default_rng(20250101)
#: By byte, for texts whose A-Z count as lower case; 0 for a blank.
BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE[65:91] = BYTE[97:123]
BYTE[[32, 9, 10, 11, 12, 13]] = 0
STEP, MIX, MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value; different values stay different."""
    x = (x ^ (x >> np.uint64(33))) * MIX
    x = (x ^ (x >> np.uint64(33))) * MIX2
    return x ^ (x >> np.uint64(33))


class Powers:
    """Powers of an odd number and their inverses, modulo 2^64, as far as a text has needed them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            n = max(n, SLICE_BYTES)
            cls.up, cls.down = (np.cumprod(np.r_[np.ones(1, np.uint64), np.full(n - 1, x, np.uint64)]) for x in (STEP, np.uint64(pow(int(STEP), -1, 1 << 64))))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """Cut a column of texts into runs of rows of about a megabyte: the first row's place, and the rows. Null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, int)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and for each text where its words begin (one more entry for the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    values = BYTE[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < size]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    Powers.reach(size)
    hashes = np.add.reduceat(values * Powers.up[:size], starts) * Powers.down[starts]
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n words; of the whole sequence if it is shorter and not empty."""
    if len(words) < n:
        return mixed((words * PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    runs = words[: len(words) - n + 1] * PLACE[0]
    for i in range(1, n):
        runs = runs + words[i : len(words) - n + 1 + i] * PLACE[i]
    return mixed(runs + np.uint64(n))
