"""SentencePiece encoding, decoding, and sampled segmentations.

A text can be cut into vocabulary pieces in many ways. Besides the model's own
encoding, ``k`` different segmentations are drawn from a distribution over all
of them, as if one after the other without putting any back: every segmentation
has a random perturbed log-probability, and the search expands the lattice in
order of the largest one that can still be reached, so it stops after ``k``.
Each comes with the probability that such a draw includes it. Random numbers
depend on the row's key alone, so a repeated task draws the same.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.sources.tables import read_table

# Text encoded at once, which bounds the lattice of its words.
SLICE_BYTES = 1 << 19

SPACE = "▁"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNKNOWN = -25.0


def uniform(seed: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 from 64-bit seeds."""
    return ((textscan.mix(textscan.mix(seed * _STEP)) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


class Lattice(NamedTuple):
    """All ways to cut words into pieces, as steps from a character over one piece.

    A character's steps lie together, the shortest first: ``count`` of them from
    ``first`` on. Each has its ``size``, ``piece``, ``chance`` and ``summed``, the
    chance of it and the shorter ones. ``others`` is the logarithm of the chance
    of all other steps.
    """

    first: np.ndarray
    count: np.ndarray
    size: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    summed: np.ndarray
    others: np.ndarray


class Vocabulary:
    """A model's pieces by the hash of their characters, and their log-probabilities.

    A BPE model states merge ranks instead; pieces are then weighted by Zipf's
    law. No piece may hold a blank behind another character.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        texts = [model.id_to_piece(i) for i in ids]
        if any(SPACE in text.lstrip(SPACE) for text in texts):
            raise ValueError("the model joins words; segmentations cannot be sampled word by word")
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.rint(scores)).all():
            scores = -np.log(2.0 - scores)
        self.longest = max(map(len, texts))
        # The beginnings of pieces are kept too: a text that begins no piece need not be read further.
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        length = np.array([len(text) for text in texts])
        hashes, number = [], []
        for size, at, total in self._beginnings(chars, np.cumsum(length) - length, length):
            hashes.append(textscan.mix(total))
            number.append(np.where(length[at] == size, at, -1))
        hashes, number = np.concatenate(hashes), np.concatenate(number)
        order = np.lexsort((-number, hashes))
        hashes, number = hashes[order], number[order]
        fresh = np.append(True, hashes[1:] != hashes[:-1])
        self.hashes, number = hashes[fresh], number[fresh]
        self.ids = np.where(number >= 0, np.array(ids)[number], -1)
        self.scores = scores[number]
        self.tables, left = [], np.arange(len(self.hashes))
        while len(left):
            table = np.full(1 << 19, -1, np.int32)
            table[self._slots(self.hashes[left], len(self.tables))] = left
            self.tables.append(table)
            left = np.setdiff1d(left, table)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    @staticmethod
    def _beginnings(chars: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size the texts that are as long, and sums over their first characters."""
        at, total = np.arange(len(start)), np.zeros(len(start), np.uint64)
        for size in range(1, int(length.max(initial=0)) + 1):
            long = length[at] >= size
            at = at[long]
            total = (total[long] + chars[start[at] + size - 1] + np.uint64(1)) * _STEP
            yield size, at, total

    @staticmethod
    def _slots(hashes: np.ndarray, number: int) -> np.ndarray:
        return ((hashes >> np.uint64(45 - 9 * number)) & np.uint64((1 << 19) - 1)).view(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` of the vocabulary; -1 where nothing has the hash."""
        found = self.tables[0][self._slots(hashes, 0)]
        other = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        # Only what lost its place to another hash is in a later table.
        for number, table in enumerate(self.tables[1:], 1):
            entry = table[self._slots(hashes[other], number)]
            found[other] = entry
            other = other[(entry >= 0) & (self.hashes[entry] != hashes[other])]
        found[other] = -1
        return found

    def lattice(self, chars: np.ndarray, ends: np.ndarray) -> Lattice:
        """The lattice of words that lie in one character array.

        A single character outside the vocabulary is its byte, or ``-2 - character`` if it has several.
        """
        n = len(chars)
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
        count = np.zeros(n, np.int64)
        at, total, steps = np.arange(n), np.zeros(n, np.uint64), []
        for size in range(1, self.longest + 1):
            total = (total + chars[at + size - 1] + np.uint64(1)) * _STEP
            entry = self.find(textscan.mix(total))
            whole = (entry >= 0) & (self.ids[entry] >= 0)
            steps.append((size, at[whole], self.ids[entry[whole]], self.scores[entry[whole]]))
            if size == 1:
                lone = np.flatnonzero(~whole)
                steps.append((1, lone, np.where(chars[lone] < 128, self.bytes[chars[lone] & 127], -2 - chars[lone].astype(np.int64)),
                              np.full(len(lone), _UNKNOWN)))
                count += 1
            else:
                count[at[whole]] += 1
            on = (entry >= 0) & (left[at] > size)
            at, total = at[on], total[on]
            if not len(at):
                break
        # Characters at the same distance from their word's end lie together, the last ones first.
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(count[order])])
        first = np.empty(n, np.int64)
        first[order] = bounds[:-1]
        sizes, piece = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
        score, to, place = np.empty(bounds[-1]), np.empty(bounds[-1], np.int64), first.copy()
        for size, at, ids, scores in steps:
            own = place[at]
            sizes[own], piece[own], score[own] = size, ids, scores
            to[own] = np.where(left[at] == size, n, at + size)
            place[at] += 1
        # Log-weight of all ways to go on from each character to the word's end.
        rest, chance = np.zeros(n + 1), np.empty(len(score), np.float32)
        levels = np.flatnonzero(np.diff(left[order], prepend=0, append=n + 1))
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            part, opens, held = slice(bounds[low], bounds[high]), bounds[low:high] - bounds[low], count[order[low:high]]
            ways = score[part] + rest[to[part]]
            top = np.maximum.reduceat(ways, opens)
            ways = np.exp(ways - np.repeat(top, held))
            total_ways = np.add.reduceat(ways, opens)
            rest[order[low:high]] = top + np.log(total_ways)
            chance[part] = ways / np.repeat(total_ways, held)
        # Summed from the other pieces: next to a chance of almost 1 a difference would lose them.
        summed, before, after = chance.copy(), np.zeros(len(chance)), np.zeros(len(chance))
        several = np.flatnonzero(count > 1)
        for turn in range(1, int(count.max(initial=0))):
            several = several[count[several] > turn]
            up, down = first[several] + turn, first[several] + count[several] - 1 - turn
            summed[up] += summed[up - 1]
            before[up] = before[up - 1] + chance[up - 1]
            after[down] = after[down + 1] + chance[down + 1]
        with np.errstate(divide="ignore"):
            return Lattice(first, count, sizes, piece, chance, summed, np.log(before + after))


class Path:
    """One segmentation of a text: for each piece its word and its step in the lattice."""

    def __init__(self, word: np.ndarray, step: np.ndarray, log_chances: np.ndarray):
        self.word, self.step, self.log_chances = word, step, log_chances
        self.before = np.zeros(len(step) + 1)
        np.cumsum(log_chances, out=self.before[1:])

    @property
    def log_chance(self) -> float:
        return float(self.before[-1])


def _draws(first: np.ndarray, word_seed: np.ndarray, lattice: Lattice, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One random segmentation of every word: the word and the step of each piece.

    ``first`` is where the word starts in the lattice.
    """
    word, at, gone = np.arange(len(first)), first, np.zeros(len(first), np.int64)
    steps = []
    while len(word):
        step = lattice.first[at]
        draw = uniform(word_seed[word] + gone.view(np.uint64)) * lattice.summed[step + lattice.count[at] - 1]
        above = np.flatnonzero(lattice.summed[step] <= draw)
        while len(above):
            step[above] += 1
            above = above[lattice.summed[step[above]] <= draw[above]]
        steps.append((word, step))
        size = lattice.size[step]
        gone = gone + size
        more = gone < length[word]
        word, at, gone = word[more], (at + size)[more], gone[more]
    if not steps:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The steps of a word follow each other; the words keep their order.
    held = np.zeros(len(first), np.int64)
    for word, _ in steps:
        held[word] += 1
    start = np.cumsum(held) - held
    path = np.empty(int(held.sum()), np.int64)
    for turn, (word, step) in enumerate(steps):
        path[start[word] + turn] = step
    return np.repeat(np.arange(len(first)), held), path


def _bounded(log_mass: np.ndarray, most: float, seed: np.ndarray) -> np.ndarray:
    """Largest perturbed values of sets with the given log-probabilities, none above ``most``."""
    with np.errstate(divide="ignore", over="ignore"):
        return log_mass - np.log(np.exp(log_mass - most) - np.log(uniform(seed)))


def distinct_paths(draws: list[Path], lattice: Lattice, starts: np.ndarray, ends: np.ndarray, seed: int, k: int
                   ) -> list[tuple[Path, float]]:
    """``k`` different segmentations (fewer if there are no more) with their inclusion probabilities.

    ``draws`` are ``k`` independent segmentations; ``starts`` and ``ends`` are
    where each word lies in the lattice.
    """
    base = np.uint64(seed)

    def options(at: int, barred: tuple[int, ...] = ()) -> np.ndarray:
        """Chances of the steps from a character, without those used up."""
        low = int(lattice.first[at])
        chances = lattice.chance[low:low + int(lattice.count[at])].copy()
        chances[[step - low for step in barred]] = 0
        return chances

    def branches(path: Path, start: int, at: int, most: float, barred: tuple[int, ...], turn: int) -> np.ndarray:
        """Perturbed values of the ways to leave ``path`` at each piece from ``start`` on.

        The steps ``barred`` are used up at the first of these, which begins at the character ``at``.
        """
        mass = lattice.others[path.step[start:]]
        if barred:
            with np.errstate(divide="ignore"):
                mass[0] = np.log(options(at, (*barred, int(path.step[start]))).sum(dtype=np.float64))
        mass += path.before[start:-1]
        values = np.full(len(path.step), -np.inf)
        values[start:] = _bounded(mass, most, base + np.arange(start, len(path.step), dtype=np.uint64) * np.uint64(64) + np.uint64(turn + 1))
        return values

    top = float(-np.log(-np.log(uniform(np.array([base])))[0]))
    found, gone = [draws[0]], [{}]
    values = [branches(draws[0], 0, 0, top, (), 0)]
    while len(found) <= k:
        best = max(range(len(found)), key=lambda i: values[i].max(initial=-np.inf))
        place = int(values[best].argmax()) if len(values[best]) else 0
        limit = float(values[best][place]) if len(values[best]) else -np.inf
        if len(found) == k or limit == -np.inf:
            break
        old, turn = found[best], len(found)
        word = int(old.word[place])
        opened = int(np.searchsorted(old.word, word))
        branch = at = int(starts[word] + lattice.size[old.step[opened:place]].sum())
        barred = gone[best].get(place, ()) + (int(old.step[place]),)
        chances, steps, end = options(at, barred), [], int(ends[word])
        while at < end:
            pick = uniform(np.array([base + np.uint64((place + len(steps)) * 64 + turn + 32)]))[0] * chances.sum()
            step = int(lattice.first[at]) + min(int((np.cumsum(chances) <= pick).sum()), len(chances) - 1)
            steps.append(step)
            at += int(lattice.size[step])
            chances = options(at) if at < end else chances
        fresh = draws[turn]
        later = int(np.searchsorted(fresh.word, word, side="right"))
        path = Path(np.concatenate([old.word[:place], np.full(len(steps), word), fresh.word[later:]]),
                    np.concatenate([old.step[:place], np.array(steps), fresh.step[later:]]),
                    np.concatenate([old.log_chances[:place], np.log(lattice.chance[steps], dtype=np.float64), fresh.log_chances[later:]]))
        # What is left at this step now belongs to the new path.
        values[best][place] = -np.inf
        found.append(path)
        gone.append({place: barred})
        values.append(branches(path, place, branch, limit, barred, turn))
    with np.errstate(over="ignore"):
        return [(path, float(-np.expm1(-np.exp(path.log_chance - limit)))) for path in found]


def _ids(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids, with characters outside the vocabulary as their bytes."""
    if not (pieces < 0).any():
        return pieces
    return np.concatenate([[p] if p >= 0 else vocabulary.bytes[list(chr(-2 - p).encode())] for p in pieces])


def sampled(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, k: int) -> list[list[dict]]:
    """Distinct segmentations of each text: ``ids``, ``log_probability``, ``inclusion``."""
    joined = "".join(SPACE + text.replace(" ", SPACE) if text else "" for text in texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) + 1 if text else 0 for text in texts])
    row_start = np.cumsum(sizes) - sizes
    blank = chars == ord(SPACE)
    opens = blank.copy()
    opens[1:] &= ~blank[:-1]
    opens[row_start[sizes > 0]] = True
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(chars))
    row = np.searchsorted(row_start + sizes, start, side="right")
    # Equal words share one place in the lattice.
    total = np.zeros(len(chars) + 1, np.uint64)
    up, down = textscan.powers(len(chars) + 1)
    np.cumsum(textscan.mix(chars.astype(np.uint64) * _STEP) * up[:len(chars)], out=total[1:])
    _, first, same = np.unique(textscan.mix((total[end] - total[start]) * down[start]), return_index=True, return_inverse=True)
    length = (end - start)[first]
    ends = np.cumsum(length)
    places = np.repeat(start[first] - (ends - length), length) + np.arange(int(length.sum()))
    lattice = vocabulary.lattice(chars[places], ends)
    word_in_row = np.arange(len(start)) - np.searchsorted(row, row)
    # Distances between words' seeds exceed the characters of any text.
    seeds = textscan.mix(keys)[row] + (word_in_row.astype(np.uint64) << np.uint64(28))
    word_end, word_start, word_length = ends[same], (ends - length)[same], length[same]
    runs = []
    for turn in range(k):
        word, step = _draws(word_start, textscan.mix(seeds + np.uint64(turn + 1)), lattice, word_length)
        cut = np.searchsorted(word, np.searchsorted(row, np.arange(len(texts) + 1))).tolist()
        runs.append((word, step, np.log(lattice.chance[step], dtype=np.float64), cut))
    row_seeds = (textscan.mix(keys) >> np.uint64(1)).tolist()
    results = []
    for number in range(len(texts)):
        own = [Path(*(part[cut[number]:cut[number + 1]] for part in parts)) for *parts, cut in runs]
        paths = distinct_paths(own, lattice, word_start, word_end, row_seeds[number], k)
        results.append([{"ids": _ids(lattice.piece[path.step], vocabulary), "log_probability": path.log_chance,
                         "inclusion": inclusion} for path, inclusion in paths])
    return results


def _sample_column(rows: list[list[dict]]) -> pa.Array:
    """The results of ``sampled`` as a column of lists."""
    flat = [sample for row in rows for sample in row]
    ids = [sample["ids"] for sample in flat]
    places = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    pieces = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))
    numbers = [pa.array([sample[name] for sample in flat], pa.float64()) for name in ("log_probability", "inclusion")]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32)),
                                    pa.StructArray.from_arrays([pieces, *numbers], ["ids", "log_probability", "inclusion"]))


def encode_texts(documents: DataFrame, model: bytes, samples: int = 2) -> DataFrame:
    """Encode whole texts, decode them again, and sample other segmentations.

    Returns per row ``doc_id``, ``ids`` (the model's encoding), ``decoded_equal``
    (whether decoding gives the text back) and ``samples``, up to ``samples``
    distinct segmentations as (``ids``, ``log_probability``, ``inclusion``).
    Null and empty texts have no pieces and one empty segmentation. Rows that
    repeat a ``doc_id`` draw the same random numbers. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = Vocabulary(processor)
        for batch in batches:
            for low, high in textscan.slices([batch.column("text")], SLICE_BYTES):
                part = batch.slice(low, high - low)
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                ids = processor.encode(texts, num_threads=1)
                equal = [a == b for a, b in zip(processor.decode(ids, num_threads=1), texts)]
                keys = pc.fill_null(part.column("doc_id"), -1).to_numpy(zero_copy_only=False).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(equal),
                     _sample_column(sampled(texts, keys, vocabulary, samples) if samples else [[]] * len(texts))],
                    ["doc_id", "ids", "decoded_equal", "samples"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded_equal boolean, "
             "samples array<struct<ids:array<int>,log_probability:double,inclusion:double>>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from the ``ids`` of each row; null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if ids is None else processor.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def read_model(path: str | None = None) -> bytes:
    """A model file; by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """``documents`` as SentencePiece ids, each with two sampled segmentations."""
    return encode_texts(read_table(spark, warehouse, "documents"), read_model())
