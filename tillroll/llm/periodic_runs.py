"""Finding passages that repeat over and over, from one word to whole pages.

Crawled and generated texts often get stuck: a menu line, a sentence or a page
is said again and again. Such a stretch is periodic, and its period may be of
any length, so comparing fixed n-grams does not find its borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.sources.tables import read_table

# A run repeats its period four times or more.
REPEATS = 4
# Periods below this are found by direct comparison, longer ones by synchronising positions.
FIRST_SCALE = 4
CHUNK_BYTES = 1 << 21

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the maximal stretches of true values."""
    padded = np.zeros(len(same) + 2, np.int8)
    padded[1:-1] = same
    steps = np.diff(padded)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _small_periods(words: np.ndarray) -> list[np.ndarray]:
    found = []
    for period in range(1, min(FIRST_SCALE, len(words))):
        start, end = _stretches(words[period:] == words[:-period])
        long = end - start >= (REPEATS - 1) * period
        start, end = start[long], end[long]
        found.append(np.stack([start, end - start + period, np.full(len(start), period)]))
    return found


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done, least = 1, values
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal values before the first difference, looking at ever larger blocks."""
    done, block = 0, 64
    while done < len(left):
        differing = left[done:done + block] != right[done:done + block]
        place = int(differing.argmax())
        if differing[place]:
            return done + place
        done += len(differing)
        block *= 2
    return done


def _extended(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The maximal stretches with the proposed periods around the proposed places, each once."""
    found: list[tuple[int, int, int]] = []
    order = np.lexsort((places, periods))
    last_period = last_end = -1
    for place, period in zip(places[order].tolist(), periods[order].tolist()):
        if period == last_period and place < last_end:
            continue
        ahead = _matching(words[place:len(words) - period], words[place + period:])
        behind = _matching(words[:place][::-1], words[period:place + period][::-1])
        last_period, last_end = period, place + ahead
        if ahead + behind >= (REPEATS - 1) * period:
            found.append((place - behind, ahead + behind + period, period))
    return np.array(found, np.int64).reshape(-1, 3).T


def _highly_periodic(runs: list[np.ndarray], scale: int, size: int) -> np.ndarray:
    """Places whose next ``scale`` words have a period of at most a quarter of that."""
    start, length, period = np.concatenate(runs, axis=1)
    inside = (period <= scale // REPEATS) & (length >= scale)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, start[inside], 1)
    np.add.at(steps, start[inside] + length[inside] - scale + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All maximal periodic stretches of a sequence, as rows start, length and smallest period.

    ``words`` holds a number per word; ``longest`` bounds the length of a stretch.

    For every scale s = 4, 8, 16, ... a set of synchronising positions is
    chosen: a position belongs to it if the smallest hash among the s-word
    windows that start at most s further on is that of the first or the last of
    them. The choice depends on the next 2s words alone, so equal passages have
    equal positions, and every s places hold one. In a stretch with a period p
    from s to 2s - 1 the position p words further on is therefore chosen too,
    with the same 2s words after it, and no nearer one has these; neighbours
    with equal contexts propose p. Windows that are themselves highly periodic
    are left out, as they would make every place a position; their short periods
    are known from smaller scales, the shortest from direct comparison. Every
    proposal is checked word by word, so hash collisions do no harm.
    """
    runs = [*_small_periods(words), np.zeros((3, 0), np.int64)]
    hashes = textscan.mix(words.astype(np.uint64) + np.uint64(1))
    scale = 1
    while REPEATS * max(scale, FIRST_SCALE) <= min(longest, len(words)):
        if scale >= FIRST_SCALE:
            twice = _joined(hashes, scale)
            ids = hashes.copy()
            ids[_highly_periodic(runs, scale, len(ids))] = _NONE
            least = _window_minimum(ids, scale + 1)
            chosen = np.flatnonzero((least != _NONE) & ((least == ids[:-scale]) | (least == ids[scale:])))
            context = twice[chosen]
            order = np.argsort(context, kind="stable")
            context, place = context[order], chosen[order]
            distance = np.diff(place)
            proposed = np.flatnonzero((context[1:] == context[:-1]) & (distance >= scale) & (distance < 2 * scale))
            runs.append(_extended(words, place[proposed], distance[proposed]))
            hashes = twice
        else:
            hashes = _joined(hashes, scale)
        scale *= 2
    start, length, period = np.concatenate(runs, axis=1)
    # A stretch is reported once, with its smallest period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), dtype=bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return np.stack([start[fresh], length[fresh], period[fresh]])


def _joined(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of windows of twice the length, from those of ``scale`` words."""
    return textscan.mix(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and how many words come before each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    ends = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(), out=ends[1:])
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.zeros(len(flat) + 1, np.int64)
    np.cumsum(filled.to_numpy(zero_copy_only=False), out=before[1:])
    return flat.filter(filled), before[ends]


def _collapse(ids: pa.Array, texts: pa.Array, min_words: int) -> pa.RecordBatch:
    words, offsets = _split(texts)
    rows, sizes = len(texts), np.diff(offsets)
    row = np.repeat(np.arange(rows), sizes)
    # One word that occurs nowhere else stands between two texts, so no stretch crosses the border.
    codes = np.arange(len(words), len(words) + rows + len(words), dtype=np.int64)
    codes[np.arange(len(words)) + row] = pc.dictionary_encode(words).indices.to_numpy(zero_copy_only=False)
    start, length, period = find_runs(codes, int(sizes.max(initial=0)))
    kept = length >= min_words
    start, length, period = start[kept], length[kept], period[kept]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    run_row = np.searchsorted(offsets[1:] + np.arange(rows), start, side="right")
    start = start - run_row
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    stays = np.cumsum(steps[:-1]) == 0
    left = np.zeros(rows + 1, np.int32)
    np.cumsum(np.bincount(row[stays], minlength=rows), out=left[1:])
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(stays))), " ")
    run_ends = np.searchsorted(run_row, np.arange(rows + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [pa.array(start - offsets[run_row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.ListArray.from_arrays(run_ends, spans), collapsed],
        ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(documents: DataFrame, min_words: int = 6) -> DataFrame:
    """Find the periodic passages of every document and keep the first period of each.

    Words lie between white space and are compared as they stand. A run is a
    stretch of at least ``min_words`` words in which every word equals the one a
    period earlier, that holds its smallest period four times or more and that
    no neighbouring word extends. A word is dropped if it lies in some run after
    that run's first period.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (structs of
    start, length and period in words, by start, then period) and
    ``collapsed_text``, the remaining words joined by one space. A null, empty
    or blank text has no words, no runs and an empty result. Rows without
    ``doc_id`` and repeated rows are treated like all others.

    Rows stay where they are: nothing is shuffled, and a task holds a few
    megabytes of text, or one text if that is longer.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, last in textscan.slices([texts], CHUNK_BYTES):
                yield _collapse(ids.slice(first, last - first), texts.slice(first, last - first), min_words)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                  "collapsed_text string")


def run_summary(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repetitive one, and checksums of runs and remaining text.

    The most repetitive run repeats its period most often; ties go to the
    smaller start, then period. Without runs its columns are null.
    """
    # Quotients of numbers below 2^26 are equal as doubles only if they are equal.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"].cast("double") / r["period"]).alias("order"), r["start"].alias("start"),
        r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Periodic passages of ``documents``."""
    return run_summary(collapse_runs(read_table(spark, warehouse, "documents")))
