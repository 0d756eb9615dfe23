"""Vectorised text helpers that run inside tasks, on the Arrow batches Spark
hands to ``mapInArrow``.

Texts are looked at as one long byte array with offsets. Hashes are taken
from prefix sums, so that the hash of any slice costs one subtraction and one
multiplication whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one step of array work looks at; arrays of eight bytes
#: per text byte stay small whatever the batch size.
PIECE_BYTES = 1 << 19

#: Bytes of a word whose hash is a sum of powers, at most.
LONG_WORD = 256

#: White space that parts words: space, tab, line feed, vertical tab, form
#: feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20231).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept between calls."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _powers[int(base)] = known
    return known[:n]


class SliceHashes:
    """64-bit hashes of slices of a sequence of unsigned 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, n), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of each slice of ``length`` values, by start."""
        n = max(len(self.sums) - length, 0)
        return mix((self.sums[length : length + n] - self.sums[:n]) * powers(_INVERSE, n))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words. Sums of powers can agree on long words that are
    built regularly, so those over ``LONG_WORD`` bytes get a cryptographic hash."""
    hashes = SliceHashes(byte_values(data)).of(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, and each row's offsets in
    them (one more than there are rows). Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def runs(batch: pa.RecordBatch, lengths: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows whose ``lengths`` add up to about ``limit``."""
    if not len(lengths):
        return
    lengths = lengths.astype(np.int64)
    part = (np.cumsum(lengths) - lengths) // limit
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(lengths)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``limit`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
    yield from runs(batch, lengths.to_numpy(zero_copy_only=False), limit)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without white space, never across rows): first byte, end,
    and each row's offsets in the list of words."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    for marks, edges in ((first, offsets[:-1][full]), (last, offsets[1:][full] - 1)):
        marks[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` neighbours, by start."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
