"""Fast scanning of whole texts inside Arrow batches.

Texts are read straight from the Arrow string buffer as bytes. Words and lines
are found with array operations, and every word, line or character n-gram gets
a 64-bit hash from prefix sums of a polynomial over its bytes, so no Python
string is made per word. Batches are cut into chunks of a few megabytes at row
boundaries, which bounds memory however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
# A chunk's rows and 50 bits of a hash share one 64-bit sort key.
ROW_BITS = 14
CHUNK_ROWS = 1 << ROW_BITS
HASH_BITS = 64 - ROW_BITS

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD_WEIGHTS = np.cumprod(np.full(64, _ODD))
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    y = x >> np.uint64(32)
    y ^= x
    y *= np.uint64(0xD6E8FEB86659FD93)
    y ^= y >> np.uint64(32)
    return y


_BYTE_VALUE = mix(mix(np.arange(1, 257, dtype=np.uint64) * _ODD) * _ODD)
# A-Z count as a-z; every other byte keeps its own value, so UTF-8 sequences are untouched.
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


class Chunk(NamedTuple):
    """Rows ``first`` .. ``first + len(offsets) - 1`` of a batch: their bytes, and where each starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Words or lines of a chunk: the row each belongs to and its byte range."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(columns: list[pa.Array], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts together take about ``limit`` bytes; a longer row is a range alone."""
    rows = len(columns[0]) if columns else 0
    ends = np.zeros(rows + 1, np.int64)
    for column in columns:
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
        ends[1:] += np.cumsum(sizes.astype(np.int64))
    first = 0
    while first < rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, rows)
        yield first, last
        first = last


def chunk(texts: pa.Array, first: int = 0) -> Chunk:
    """The bytes of a string column and where each row starts; null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    rows = len(texts)
    _, offset_buffer, data_buffer = texts.buffers()
    if not rows or data_buffer is None or not data_buffer.size:
        return Chunk(first, np.zeros(0, np.uint8), np.zeros(rows + 1, np.int64))
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + rows + 1]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]]
    return Chunk(first, data, offsets - offsets[0])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of about ``limit`` bytes at row boundaries."""
    for first, last in slices([texts], limit):
        yield chunk(texts.slice(first, last - first), first)


def word_weight(place: int) -> np.uint64:
    """Factor of the word at ``place`` in the hash of a sequence."""
    return _WORD_WEIGHTS[place]


def is_space(data: np.ndarray) -> np.ndarray:
    """Where the space and the control characters from tab to carriage return are."""
    return (data == 32) | (data - np.uint8(9) < 5)


def spans(is_gap: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of bytes that are no gap, never crossing the end of a row."""
    inside = np.zeros(len(is_gap) + 2, dtype=bool)
    inside[1:-1] = ~is_gap
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    inner = offsets[1:-1]
    touching = inner[inside[inner] & inside[inner + 1]]
    opens[touching] = True
    closes[touching] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    row = np.searchsorted(offsets, start, side="right") - 1
    return Spans(row, start, end)


class Hasher:
    """Hashes of any byte ranges of one chunk, in lower case (A-Z only)."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers, self._inverses = _POWERS.upto(n + 1)
        self._sums = np.zeros(n + 1, np.uint64)
        values = _BYTE_VALUE[data]
        values *= powers[:n]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])


class _Powers:
    """Powers of the polynomial's base and of its inverse, kept between the chunks of a task."""

    def __init__(self) -> None:
        self.tables = (np.ones(1, np.uint64),) * 2

    def __reduce__(self):
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            steps = np.ones((2, max(n, CHUNK_BYTES + 1)), np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
            self.tables = tuple(np.cumprod(steps, axis=1))
        return self.tables


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash polynomial's base, and of its inverse."""
    return _POWERS.upto(n)


def words(piece: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the words between white space, in lower case (A-Z only)."""
    found = spans(is_space(piece.data), piece.offsets)
    return found.row, Hasher(piece.data)(found.start, found.end)


def word_shingles(piece: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a row, with the rows.

    A row with fewer words has one shingle: its whole sequence.
    """
    row, hashes = words(piece)
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    held = np.zeros(n, np.uint64)
    for step in range(min(size, n)):
        same = row[step:] == row[:n - step]
        joined[:n - step] += np.where(same, hashes[step:] * _WORD_WEIGHTS[step], 0)
        held[:n - step] += same
    first = np.ones(n, dtype=bool)
    first[1:] = row[1:] != row[:-1]
    keep = (held == size) | first
    return row[keep], mix(joined[keep] + held[keep])


def char_shingles(piece: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive bytes (eight at most) of a row in lower case, with the rows.

    A shorter row that is not empty has one shingle: all of it.
    """
    if not 1 <= size <= 8:
        raise ValueError("a character shingle has one to eight bytes")
    n, lengths = len(piece.data), np.diff(piece.offsets)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = _LOWER[piece.data]
    # The eight bytes from every place on, read as one number.
    value = np.ndarray(n, np.uint64, padded, strides=(1,)).copy()
    value &= np.uint64((1 << 8 * size) - 1)
    opens = np.ones(n, dtype=bool)
    filled = lengths > 0
    first, end = piece.offsets[:-1][filled], piece.offsets[1:][filled]
    for left in range(1, size):
        opens[np.maximum(end - left, first)] = False
    short = end - first < size
    value[first[short]] &= (np.uint64(1) << (8 * (end - first)[short]).astype(np.uint64)) - np.uint64(1)
    opens[first[short]] = True
    row = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
    return row[opens], mix(mix(value[opens] + np.uint64(1)))


def distinct_keys(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct keys: the row in the upper bits, the hash's upper 50 bits below."""
    keys = (row.astype(np.uint64) << np.uint64(HASH_BITS)) | (hashes >> np.uint64(ROW_BITS))
    keys.sort()
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return keys[fresh]


def key_rows(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64)
