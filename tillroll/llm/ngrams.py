"""Hashed subwords of whole texts, and mean weights over them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import textscan

# Bytes per subword; the blank before or after a word counts as one.
SIZES = (4, 6)


class Passages(NamedTuple):
    """Passages of a chunk: the row of each, its first byte, and how many subwords it holds."""

    row: np.ndarray
    start: np.ndarray
    subwords: np.ndarray


def framed(texts: pa.Array) -> pa.Array:
    """Texts with a blank at both ends, so that subwords see where words begin and end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    blank = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(blank, texts, blank, pa.scalar("", pa.large_string()))


def subwords(piece: textscan.Chunk, buckets_log2: int) -> list[np.ndarray]:
    """For each size, the bucket of the subword that starts at every byte; -1 where none does.

    A subword lies within one word and the blanks around it. White space of any
    kind counts as a blank, A-Z as lower case.
    """
    gap = textscan.is_space(piece.data)
    data = np.where(gap, np.uint8(32), piece.data)
    hasher = textscan.Hasher(data)
    gaps = np.zeros(len(data) + 1, np.int32)
    np.cumsum(gap, out=gaps[1:])
    found = []
    for size in SIZES:
        places = np.full(len(data), -1, np.int32)
        if len(data) >= size:
            start = np.arange(len(data) - size + 1)
            bucket = hasher(start, start + size) >> np.uint64(64 - buckets_log2)
            inner = gaps[size - 1:-1] - gaps[1:len(gaps) - size + 1]
            places[:len(start)] = np.where(inner == 0, bucket.astype(np.int32), -1)
        found.append(places)
    return found


def passages(piece: textscan.Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut every row into passages of ``words`` words; ``words=0`` keeps rows whole.

    Returns the row and the first byte of each passage; every row has one at least.
    """
    rows = len(piece.offsets) - 1
    row, start = np.arange(rows), piece.offsets[:-1]
    if words:
        found = textscan.spans(textscan.is_space(piece.data), piece.offsets)
        first = np.searchsorted(found.row, np.arange(rows))
        place = np.arange(len(found.row)) - first[found.row]
        later = (place % words == 0) & (place > 0)
        # The blank before a word belongs to its passage.
        row = np.concatenate([row, found.row[later]])
        start = np.concatenate([start, found.start[later] - 1])
        order = np.argsort(start, kind="stable")
        row, start = row[order], start[order]
    return row, start


def mean_weights(piece: textscan.Chunk, weights: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of ``weights`` over the subwords of every passage, with the passages' rows."""
    row, start = passages(piece, words)
    padded = np.append(weights, np.float32(0))
    total, count = np.zeros(len(row)), np.zeros(len(row))
    for places in subwords(piece, int(len(weights)).bit_length() - 1):
        total += np.add.reduceat(padded[places], start, dtype=np.float64)
        count += np.add.reduceat(places >= 0, start, dtype=np.int64)
    return row, total / np.maximum(count, 1)


def bags(texts: pa.Array, buckets_log2: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subwords of all passages in one list: row of each passage, where its subwords begin, and their buckets."""
    rows, counts, found = [], [], []
    for piece in textscan.chunks(framed(texts)):
        row, start = passages(piece, words)
        places = np.stack(subwords(piece, buckets_log2), axis=1)
        counts.append(np.add.reduceat((places >= 0).sum(axis=1), start))
        rows.append(row + piece.first)
        found.append(places[places >= 0])
    counts = np.concatenate(counts)
    return np.concatenate(rows), np.cumsum(counts) - counts, np.concatenate(found)
