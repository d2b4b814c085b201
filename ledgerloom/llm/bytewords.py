"""The words of many texts at once, by a table that says which bytes belong to words.

A column of texts is one run of bytes, so numpy finds all its words without a
Python object for any of them. Texts are UTF-8; the bytes of a character beyond
ASCII are treated alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

INSIDE, BLANK, BREAK = 0, 1, 2  # of a word; between words; between pieces of a text
LONG_WORD = 64  # bytes; pairs with a longer second word get their CRC one by one

REMAINDERS = np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)  # what a byte adds to a CRC-32


def byte_table(blank: str, breaks: str = "") -> np.ndarray:
    """What each byte is. The arguments list ASCII characters."""
    table = np.full(256, INSIDE, np.uint8)
    table[[ord(x) for x in blank]] = BLANK
    table[[ord(x) for x in breaks]] = BREAK
    return table


@dataclass
class Words:
    """All words of a column of texts, A-Z in lower case, in order."""

    ids: np.ndarray  # each word's place in ``names``
    names: pa.Array  # the different words
    pieces: np.ndarray  # the same number for the words of one piece; pieces never cross texts
    starts: np.ndarray  # each text's first word, and the end


def split_words(texts: pa.LargeStringArray, table: np.ndarray) -> Words:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return Words(np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = table[data]
    inside = kinds == INSIDE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < size]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    letters = np.r_[0, np.cumsum(inside)]
    ends = np.r_[letters[starts], letters[-1]].astype(np.int64)
    words = pc.ascii_lower(pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside].tobytes()))).dictionary_encode()
    firsts = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))
    return Words(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary, np.cumsum(kinds == BREAK)[starts] + text, firsts)


def column_slices(column: pa.ChunkedArray | pa.Array, n_bytes: int) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """Cut a column of texts into runs of rows of about ``n_bytes``: the first row's place, and the rows. Null reads as empty."""
    texts = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + n_bytes, side="right")))
        yield at, texts.slice(at, end - at)
        at = end


def crc_states(names: pa.Array, start: int = 0) -> np.ndarray:
    """The CRC-32 of each word, continued from ``start``."""
    return np.array([zlib.crc32(x, start) for x in names.cast(pa.large_binary()).to_pylist()], np.uint32)


def joined_crcs(before: np.ndarray, after: np.ndarray, names: pa.Array, second: np.ndarray) -> np.ndarray:
    """The CRC-32 of two strings in one, from their own: ``before``, and ``after``, which is that of word ``second`` in ``names``.

    The first CRC is moved on by a zero byte for each byte of the second string.
    """
    lengths = pc.binary_length(names).to_numpy(zero_copy_only=False)[second]
    moved = before.copy()
    for i in range(min(LONG_WORD, int(lengths.max(initial=0)))):
        rest = np.flatnonzero(lengths > i)
        moved[rest] = (moved[rest] >> np.uint32(8)) ^ REMAINDERS[moved[rest] & np.uint32(255)]
    out = moved ^ after
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = zlib.crc32(names[int(second[i])].as_py().encode(), int(before[i]))
    return out
