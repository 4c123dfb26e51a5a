"""Finding documents that hold passages of a benchmark, also with words replaced.

A mask names which words of a short window count; the others may differ. All
windows of the benchmark and of the corpus are hashed under a few fixed masks,
equal hashes are joined, and around each hit the words are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

# Words compared in an overlap, and how many of them may differ.
OVERLAP, REPLACED = 13, 2
# Positions that count. Whatever two words of 13 are replaced, one of these
# masks fits somewhere in the overlap without touching them.
MASKS = ((0, 1, 2, 5, 6, 7), (0, 2, 3, 5, 7, 8))
# Benchmark texts shorter than an overlap count as a whole. From 8 words on one
# word may be replaced: then one of the masks above or this one fits.
SHORT, SHORT_MASK = 8, (0, 1, 2, 3, 4)
# Below that all words must be there. Fewer than four are everyday phrases, so
# they count only where they are a document's whole text.
PHRASE = 4
ALL_MASKS = (*MASKS, SHORT_MASK, *(tuple(range(words)) for words in range(1, SHORT)))
FILTER_BITS = 24


def masks_fit(masks: tuple = MASKS, overlap: int = OVERLAP, replaced: int = REPLACED) -> bool:
    """Whether every choice of ``replaced`` positions leaves one mask untouched somewhere."""
    placed = [{shift + at for at in mask} for mask in masks for shift in range(overlap - mask[-1])]
    return all(any(not spots & set(lost) for spots in placed) for lost in combinations(range(overlap), replaced))


def _words(piece: textscan.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of words without punctuation: runs of letters, digits and non-ASCII bytes."""
    lower = piece.data | 32
    inside = (lower - np.uint8(97) < 26) | (piece.data - np.uint8(48) < 10) | (piece.data > 127)
    found = textscan.spans(~inside, piece.offsets)
    return found.row, textscan.Hasher(piece.data)(found.start, found.end)


def _seeds(row: np.ndarray, hashes: np.ndarray, masks: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of ``masks`` (places in ``ALL_MASKS``), the windows inside one row and their hashes."""
    for number in masks:
        mask = ALL_MASKS[number]
        count = len(hashes) - mask[-1]
        if count > 0:
            total = np.full(count, number, np.uint64)
            for order, at in enumerate(mask):
                total += hashes[at:at + count] * textscan.word_weight(order)
            start = np.flatnonzero(row[:count] == row[mask[-1]:])
            yield number, start, textscan.mix(total[start])


def _fits_text(number: int, words: np.ndarray) -> np.ndarray:
    """Whether a mask serves benchmark texts of so many words."""
    if number < len(MASKS):
        return words >= SHORT
    if number == len(MASKS):
        return (words >= SHORT) & (words < OVERLAP)
    return words == len(ALL_MASKS[number])


def _surroundings(row: np.ndarray, hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """32-bit word hashes from 12 words before each start to 12 after; 0 beyond the row's ends."""
    reach = np.arange(1 - OVERLAP, OVERLAP)
    at = start[:, None] + reach
    inside = (at >= 0) & (at < len(row))
    at = np.clip(at, 0, max(len(row) - 1, 0))
    inside &= row[at] == row[start][:, None]
    return np.where(inside, (hashes[at] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))


def _windows(texts: DataFrame, keys: list[str], masks: list[int] | None = None,
             filter_bits: np.ndarray | None = None) -> DataFrame:
    """Hashed windows of ``texts``: the long columns ``keys``, ``mask``, ``seed`` and ``near``.

    Benchmark texts have the windows that their length asks for. Documents have
    those of ``masks`` that may be in the benchmark by ``filter_bits``.
    """
    shared = None if filter_bits is None else texts.sparkSession.sparkContext.broadcast(filter_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in textscan.chunks(batch.column("text")):
                row, hashes = _words(piece)
                rows = len(piece.offsets) - 1
                words = np.bincount(row, minlength=rows)
                for number, start, seed in _seeds(row, hashes, range(len(ALL_MASKS)) if shared is None else masks):
                    if shared is None:
                        known = _fits_text(number, words[row[start]])
                        start, seed = start[known], seed[known]
                    else:
                        bits = shared.value
                        for shift in (0, FILTER_BITS):
                            spot = (seed >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
                            known = bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 == 1
                            start, seed = start[known], seed[known]
                    near, width = _surroundings(row, hashes, start), 4 * (2 * OVERLAP - 1)
                    blocks = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(width), len(start), [None, pa.py_buffer(np.ascontiguousarray(near))])
                    own = [batch.column(key).slice(piece.first, rows).take(pa.array(row[start])) for key in keys]
                    yield pa.RecordBatch.from_arrays(
                        [*own, pa.array(np.full(len(start), number, np.int32)), pa.array(seed.view(np.int64)), blocks.cast(pa.binary())],
                        [*keys, "mask", "seed", "near"])

    made = ", ".join(f"{key} long" for key in keys)
    return texts.select(*keys, "text").mapInArrow(run, f"{made}, mask int, seed long, near binary")


def _filter(seeds: DataFrame) -> np.ndarray:
    """A bit set of fixed size (2 MB) that knows every seed, and few other values."""
    spots = F.explode(F.array(*[F.shiftright("seed", shift).bitwiseAND((1 << FILTER_BITS) - 1)
                                for shift in (0, FILTER_BITS)]))
    parts = (seeds.select(spots.alias("spot"))
             .groupBy(F.shiftright("spot", 3).alias("byte"))
             .agg(F.bit_or(F.expr("shiftleft(1, CAST(spot & 7 AS INT))")).alias("bits")))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part in parts.toLocalIterator():
        bits[part["byte"]] = part["bits"]
    return bits


def _verified(hits: DataFrame) -> DataFrame:
    """The hits (``doc_id``, ``copy``, ``near``, ``item_id``, ``test_near``) that lie in a long enough overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            mine, test = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint32).reshape(len(batch), -1)
                          for name in ("near", "test_near"))
            same = ((mine == test) & (test > 0)).astype(np.int8)
            held = (test > 0).astype(np.int8)
            windows = [np.lib.stride_tricks.sliding_window_view(part, OVERLAP, axis=1).sum(axis=2)
                       for part in (same, held)]
            lost = np.where(windows[1] == OVERLAP, OVERLAP - windows[0], OVERLAP)
            # A text shorter than an overlap lies inside the surroundings as a whole.
            words = held.sum(axis=1)
            whole = words - same.sum(axis=1) <= (words >= SHORT)
            whole &= (words >= PHRASE) | ((mine > 0).sum(axis=1) == words)
            good = np.where(words < OVERLAP, whole, lost.min(axis=1) <= REPLACED)
            yield batch.select(["doc_id", "copy", "item_id"]).filter(pa.array(good))

    return hits.select("doc_id", "copy", "item_id", "near", "test_near").mapInArrow(run, "doc_id long, copy long, item_id long")


def _copy() -> Column:
    """What tells documents without an id apart: a hash of their text; null for others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark passages: distinct ``doc_id``, ``copy``, ``item_id``.

    A passage is 13 consecutive words of a benchmark text, of which two may be
    replaced. A shorter text counts as a whole: with 8 to 12 words one may be
    replaced, with fewer none, and a text of one to three words must be all
    that the document says. Case (A-Z), punctuation and white space do not
    matter. Null texts and texts without words match nothing.

    Documents without an id have a hash of their text in ``copy``, which is
    null for others; benchmark texts without ``item_id`` have such a hash
    there. Rows that repeat an id count as one.
    """
    checkpoint_dir(documents.sparkSession)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.xxhash64("text")).alias("item_id"), "text")
    # Where a seed repeats with the same surroundings one copy is enough.
    tests = _windows(items, ["item_id"]).withColumnRenamed("near", "test_near").distinct().checkpoint()
    # Ten values at most.
    masks = sorted(row["mask"] for row in tests.select("mask").distinct().collect())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _copy().alias("copy"), "text")
    hits = _windows(texts, ["doc_id", "copy"], masks, _filter(tests.select("seed"))).drop("mask")
    return _verified(hits.join(tests, "seed")).distinct()


def without_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    # Names that no column of the documents has.
    own = [f"found_{key}_{'_'.join(documents.columns)}" for key in ("doc_id", "copy")]
    found = benchmark_overlaps(documents, benchmark).select("doc_id", "copy").distinct().toDF(*own)
    same = F.col("doc_id").eqNullSafe(F.col(own[0])) & _copy().eqNullSafe(F.col(own[1]))
    return documents.join(found, same, "left_anti")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``contaminated`` and ``n_items``, the benchmark texts it overlaps."""
    counts = (benchmark_overlaps(documents, benchmark).groupBy("doc_id", "copy").agg(F.count("*").alias("n_items"))
              .toDF("found_id", "found_copy", "n_items"))
    # Only ids and hashes are moved, not texts.
    rows = documents.select("doc_id", _copy().alias("copy"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & F.col("copy").eqNullSafe(F.col("found_copy"))
    return rows.join(counts, same, "left").select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), F.coalesce("n_items", F.lit(0)).alias("n_items"))


def document_contamination(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``."""
    return contamination(read_table(spark, warehouse, "documents"), read_table(spark, warehouse, "benchmark"))
