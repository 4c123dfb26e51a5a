"""Grouping words with their rare misspellings and variants."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

CHUNK_BYTES = 1 << 21
PAIR_ROWS = 100_000


def count_words(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """Words of at least ``min_letters`` code points and how often they occur, if at least ``min_count`` times.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF of
    ``text``, with A-Z in lower case. Null texts have none. Returns ``word`` and
    ``n``.
    """
    pattern = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(0), Counter()
            for first, last in textscan.slices([texts], CHUNK_BYTES):
                lower = pc.ascii_lower(pc.fill_null(texts.slice(first, last - first), ""))
                found.update(pattern.findall("\n".join(lower.to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _shared(letters: Column) -> Column:
    """How many letters at its start or end a word surely shares with a near word that is not shorter.

    One edit leaves either half alone, so half the length would do; it is
    rounded down to 1, 2, 3, 4, 6, 8, 12 ... so that few words belong to two groups.
    """
    half = F.floor(letters / 2).cast("int")
    power = F.pow(F.lit(2), F.length(F.bin(half)) - 1).cast("int")
    more = (power * 1.5).cast("int")
    return F.when(half >= more, more).otherwise(power)


def near_in_list(words: list[str], shared: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each place of a sorted list of distinct words, the later places whose words are one edit away.

    All words start with the same ``shared`` letters. The words are scanned in
    order, each against all later ones at once. Of the edit matrix only the
    diagonal and its two neighbours matter. Their rows for the letters that a
    word has in common with the one before are kept, and words for which all
    three exceed one edit leave a row, so a row without words ends every word
    that starts alike.
    """
    sizes = np.array([len(word) for word in words])
    width = int(sizes.max()) + 2
    letters = np.zeros((len(words), width), np.uint32)
    letters[np.arange(width) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    common = (letters[1:] != letters[:-1]).argmax(axis=1).tolist()
    letters = np.ascontiguousarray(letters.T)
    ones = np.ones(len(words), np.uint8)
    rows = [(np.arange(len(words)), ones, ones * 0, ones)]
    for place, word in enumerate(words[:-1]):
        if place:
            del rows[max(common[place - 1] - shared, 0) + 1:]
        others, below, level, above = rows[-1]
        depth = shared + len(rows) - 1
        while depth < len(word):
            later = int(others.searchsorted(place, side="right"))
            others, below, level, above = others[later:], below[later:], level[later:], above[later:]
            if not len(others):
                break
            letter = letters[depth, place]
            below = np.minimum(below + (letters[depth - 1][others] != letter), level + 1)
            level = np.minimum(np.minimum(level + (letters[depth][others] != letter), above + 1), below + 1)
            above = np.minimum(above + (letters[depth + 1][others] != letter), level + 1)
            close = np.flatnonzero(np.minimum(np.minimum(below, level), above) < 2)
            others, below, level, above = others[close], below[close], level[close], above[close]
            rows.append((others, below, level, above))
            depth += 1
        if depth == len(word) and len(others):
            longer = sizes[others] - len(word)
            edits = np.where(longer == 0, level, np.where(longer == 1, above, np.where(longer == -1, below, 2)))
            near = others[(edits == 1) & (others > place)]
            if len(near):
                yield place, near


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan every group of a sorted partition; each pair comes from one group alone."""
    def group_pairs(at_end: bool, shared: int, words: list[str], counts: list[int], sure: list[int]) -> Iterator[tuple]:
        for place, near in near_in_list(words, shared):
            word = words[place]
            for other in near.tolist():
                owner = min(sure[place], sure[other])
                # Words that also start alike are a pair of the groups by start.
                if owner == shared and not (at_end and word[-owner:] == words[other][-owner:]):
                    yield word, counts[place], words[other], counts[other], at_end

    def groups() -> Iterator[tuple]:
        key, rows = None, ([], [], [])
        for batch in batches:
            for at_end, shared, word, n, sure in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (at_end, shared, word[:shared]):
                    if len(rows[0]) > 1:
                        yield from group_pairs(*key[:2], *rows)
                    key, rows = (at_end, shared, word[:shared]), ([], [], [])
                for values, value in zip(rows, (word, n, sure)):
                    values.append(value)
        if len(rows[0]) > 1:
            yield from group_pairs(*key[:2], *rows)

    def batch_of(pairs: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        columns = list(zip(*pairs)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["a", "n_a", "b", "n_b", "reversed"])

    held: list[tuple] = []
    for pair in groups():
        held.append(pair)
        if len(held) == PAIR_ROWS:
            yield batch_of(held)
            held = []
    yield batch_of(held)


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, deleted or replaced code point.

    ``words`` holds distinct ``word`` values and their counts ``n``. Returns
    ``word``, ``near`` and ``near_n``.

    One edit leaves the first or the second half of a word alone. So every word
    joins a group of words with the same start and, read backwards, one with the
    same end; each group is sorted and scanned by ``near_in_list``. The start
    grows with the length of the words, which keeps groups small.
    """
    length = F.length("word")
    sure = _shared(length)
    # A word may also be the longer one of a pair.
    shares = F.array_distinct(F.array(sure, _shared(F.greatest(length - 1, F.lit(2)))))
    sides = words.where(length > 1).select("n", sure.alias("sure"), F.explode(shares).alias("shared"), "word").select(
        "*", F.explode(F.array(F.struct(F.lit(False).alias("at_end"), F.col("word").alias("text")),
                               F.struct(F.lit(True).alias("at_end"), F.reverse("word").alias("text")))).alias("side"))
    ordered = (sides.select("side.at_end", "shared", "side.text", "n", "sure")
               .repartition("at_end", "shared", F.substring("text", F.lit(1), F.col("shared")))
               .sortWithinPartitions("at_end", "shared", "text"))
    pairs = ordered.mapInArrow(_near_pairs, "a string, n_a long, b string, n_b long, reversed boolean")
    a, b = (F.when(F.col("reversed"), F.reverse(side)).otherwise(F.col(side)) for side in ("a", "b"))
    both = F.array(F.struct(a.alias("word"), b.alias("near"), F.col("n_b").alias("near_n")),
                   F.struct(b.alias("word"), a.alias("near"), F.col("n_a").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` that has one to the last.

    Counts grow along the way by a fixed factor, so a few steps reach every end,
    and each step only moves the words that are not there yet.
    """
    steps = [forms.select("word", F.col("form").alias("at"), F.lit(0).alias("step"))]
    onward = forms.select(F.col("word").alias("at"), F.col("form").alias("next"))
    while True:
        moved = (steps[-1].join(onward, "at").select("word", F.col("next").alias("at"), F.lit(len(steps)).alias("step"))
                 .checkpoint())
        if moved.isEmpty():
            break
        steps.append(moved)
    return reduce(DataFrame.unionByName, steps).groupBy("word").agg(F.max_by("at", "step").alias("root"))


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Tie rare words to the frequent word that they are most likely a variant of.

    ``words`` holds distinct ``word`` values of at least two letters and their
    counts ``n``, as ``count_words`` returns them; null and shorter words stay
    without near words. Two words are near if one inserted, deleted or replaced
    code point makes them equal. The ``form`` of a word is its near word with the
    largest count, at equal counts the first by code points, if that count is at
    least ``times`` (two or more) its own.

    Returns ``word``, ``n``, ``n_near`` (number of near words), ``form``,
    ``form_n`` (its count) and ``root``: the end of the chain of forms, or the
    word itself.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    checkpoint_dir(words.sparkSession)
    words = words.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.order") >= times * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def word_variants(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(count_words(read_table(spark, warehouse, "documents")))
