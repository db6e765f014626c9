"""Words of Arrow text columns as numpy arrays, for use inside Spark tasks.

Texts are read as UTF-8 bytes with A-Z lower-cased. A word is a maximal run of
the bytes that a 256-entry table marks; words never cross rows. Rows are taken
in slices of a few megabytes, so memory stays bounded however large a batch is
(one text longer than a slice makes a slice of its own). A NULL text has no
bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE)
    up[0] = 1
    down = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class SubstringHashes:
    """64-bit hashes of any substrings of a byte array, from prefix sums."""

    def __init__(self, data: np.ndarray):
        n = max(SLICE_BYTES * 2, len(data) + 1)
        up, self._down = _powers(1 << (n - 1).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self._sums[end] - self._sums[start]) * self._down[start]
        return mixed(value + (end - start).astype(np.uint64))


@dataclass
class Slice:
    """Neighbouring rows of a batch; rows are counted from ``first``."""
    first: int
    data: np.ndarray        # their bytes, joined
    row_start: np.ndarray   # where each row begins in data, and the end


@dataclass
class Words(Slice):
    row: np.ndarray         # the row of each word
    start: np.ndarray       # its first byte in data
    end: np.ndarray         # after its last byte
    hash: np.ndarray        # 64-bit hash of its bytes
    row_word: np.ndarray    # each row's first word, and the number of words


def byte_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The raw bytes of a string column, slice by slice."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    raw = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Slice(row, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def word_slices(texts: pa.Array, word_bytes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The lower-cased words of a string column, slice by slice."""
    for part in byte_slices(texts, size):
        data = LOWER[part.data]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = word_bytes[data]
        edge = np.zeros(len(data) + 1, dtype=bool)  # a row begins here
        edge[part.row_start] = True
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside[:-1]
        start = np.flatnonzero(inside & (~before | edge))
        end = np.flatnonzero(before & (~inside | edge))
        row_word = np.searchsorted(start, part.row_start)
        yield Words(part.first, data, part.row_start,
                    np.repeat(np.arange(len(part.row_start) - 1), np.diff(row_word)),
                    start, end, SubstringHashes(data)(start, end), row_word)


def pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The substrings of ``data`` as a binary column."""
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=offsets[1:])
    at = np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring hashes, by first position."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k:k + n]
    return mixed(total)


def text_of(name: str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def some_rows(table: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key``: the same ones each time."""
    share = min(1.0, rows / max(1, table.count()))
    return table.where(F.pmod(F.xxhash64(F.lit(5), key), F.lit(1 << 40)) < F.lit(int(share * (1 << 40))))
