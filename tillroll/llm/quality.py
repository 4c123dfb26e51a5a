"""Judging text quality without labelled examples.

Simple rules vote on every document: good, poor or no opinion. How often each
rule is right is not known; expectation-maximisation estimates it from how the
rules agree over the whole corpus, and gives every pattern of votes a
probability. These probabilities are the labels of a linear scorer over hashed
subwords and the measures behind the rules, which then judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import ngrams, textscan
from tillroll.llm.joins import hash_limit
from tillroll.sources.tables import read_table

GOOD, POOR, SILENT = 0, 1, 2


@dataclass(frozen=True)
class Training:
    """How the scorer is fitted; ``sample`` bounds the documents it learns from."""

    sample: int = 2000
    buckets_log2: int = 18
    turns: int = 40
    # Step sizes of the subword weights, the weights of the measures and the offset.
    rates: tuple[float, float, float] = (20000.0, 50.0, 2.0)


# What each rule measures, and the ranges that speak for a good and for a poor text.
RULES = {
    "symbols": ((0, 0.002), (0.02, 1)),        # share of bytes that are symbols rare in prose
    "capitals": ((0, 0.08), (0.3, 1)),         # share of A-Z among ASCII letters
    "shouts": ((0, 0.002), (0.02, 1)),         # share of exclamation marks
    "long_words": ((0.4, 0.85), (0.9, 1)),     # share of words over three bytes
    "repetition": ((0, 0.1), (0.4, 1)),        # share of three-word shingles seen before in the text
}
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#$%&*<>{}[]|=@\\^~_+", np.uint8))


def measures(piece: textscan.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """What the rules measure in each text (0 to 1), and its number of words."""
    rows, data = len(piece.offsets) - 1, piece.data

    def count(where: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(where)])
        return total[piece.offsets[1:]] - total[piece.offsets[:-1]]

    found = textscan.spans(textscan.is_space(data), piece.offsets)
    words = np.bincount(found.row, minlength=rows)
    row, hashes = textscan.word_shingles(piece, 3)
    shingles = np.bincount(row, minlength=rows)
    distinct = np.bincount(textscan.key_rows(textscan.distinct_keys(row, hashes)), minlength=rows)
    size = np.maximum(np.diff(piece.offsets), 1)
    capitals, small = count(data - np.uint8(65) < 26), count(data - np.uint8(97) < 26)
    return np.stack([
        count(_SYMBOLS[data]) / size, capitals / np.maximum(capitals + small, 1), count(data == 33) / size,
        np.bincount(found.row[found.end - found.start > 3], minlength=rows) / np.maximum(words, 1),
        1 - distinct / np.maximum(shingles, 1)], axis=1), words


def rule_votes(values: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A vote per text and rule; texts under 20 words are judged by none."""
    votes = np.full(values.shape, SILENT)
    for column, ranges in enumerate(RULES.values()):
        for vote, (low, high) in zip((GOOD, POOR), ranges):
            votes[(values[:, column] >= low) & (values[:, column] <= high) & (words >= 20), column] = vote
    return votes


def rule_accuracies(patterns: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """Probability that a document with each pattern of votes is poor.

    ``patterns`` has a row per distinct pattern and a column per rule,
    ``counts`` the documents with it. For each class and rule the distribution
    of votes is estimated. Each rule knows one kind of junk, so at the start a
    single vote for poor counts more than the others' votes for good.
    """
    cast = np.stack([patterns == vote for vote in (GOOD, POOR, SILENT)], axis=2).astype(float)
    chance = np.where((patterns == POOR).any(axis=1), 0.9, 0.1)
    for _ in range(turns):
        logs = []
        for weight in (counts * (1 - chance), counts * chance):
            votes = np.einsum("p,prv->rv", weight, cast) + 0.5
            logs.append(np.log(weight.sum() + 1) + np.einsum(
                "prv,rv->p", cast, np.log(votes / votes.sum(axis=1, keepdims=True))))
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return chance


def _fit(texts: pa.Array, poor_by_votes: dict[tuple, float], how: Training) -> np.ndarray:
    """Weights of subwords and measures, and the offset, of a linear scorer for poor texts."""
    parts = [measures(piece) for piece in textscan.chunks(texts)]
    values, words = (np.concatenate(part) for part in zip(*parts))
    poor = np.array([poor_by_votes[tuple(votes)] for votes in rule_votes(values, words).tolist()])
    _, start, found = ngrams.bags(texts, how.buckets_log2, 0)
    counts = np.diff(np.append(start, len(found)))
    size, text_of = np.maximum(counts, 1), np.repeat(np.arange(len(texts)), counts)
    weights = [np.zeros(1 << how.buckets_log2), np.zeros(len(RULES)), np.zeros(1)]
    speeds = [np.zeros_like(part) for part in weights]
    for _ in range(how.turns):
        score = np.bincount(text_of, weights[0][found], len(texts)) / size + values @ weights[1] + weights[2]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - poor) / len(texts)
        steps = (np.bincount(found, (error / size)[text_of], len(weights[0])), error @ values, error.sum())
        for part, speed, step, rate in zip(weights, speeds, steps, how.rates):
            speed *= 0.9
            speed += step
            part -= rate * speed
    return np.concatenate(weights).astype(np.float32)


def vote_counts(documents: DataFrame) -> dict[tuple, int]:
    """How many ``documents`` have each pattern of votes; 243 patterns at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in textscan.chunks(batch.column("text")):
                patterns, counts = np.unique(rule_votes(*measures(piece)), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(patterns.tolist()), pa.array(counts)], ["votes", "n"])

    counted = (documents.select("text").mapInArrow(run, "votes array<long>, n long")
               .groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes"))
    return {tuple(row["votes"]): row["n"] for row in counted.collect()}


def quality_model(documents: DataFrame, how: Training = Training()) -> np.ndarray:
    """Fit the scorer on ``documents`` (``doc_id``, ``text``).

    The rules vote on all documents. The scorer learns from ``how.sample``
    documents, chosen by a hash of id and text, in one task. Only hashes below a
    limit that follows from the number of documents take part in the choice.
    """
    counts = vote_counts(documents)
    if not counts:
        return np.zeros((1 << how.buckets_log2) + len(RULES) + 1, np.float32)
    chance = rule_accuracies(np.array(list(counts)), np.array(list(counts.values()), float))
    known = dict(zip(counts, map(float, chance)))
    sample = (documents.select(F.xxhash64("doc_id", "text").alias("order"), F.coalesce("text", F.lit("")).alias("text"))
              .where(F.col("order") <= hash_limit(how.sample + how.sample // 4 + 100, sum(counts.values())))
              .orderBy("order").limit(how.sample))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(frame.sort_values("order")["text"], pa.large_string())
        return pd.DataFrame({"weights": [_fit(texts, known, how).tobytes()]})

    return np.frombuffer(sample.groupBy().applyInPandas(fit, "weights binary").first()["weights"], np.float32)


def quality_scores(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """All columns of ``documents`` and ``quality``, 0 (poor) to 1 (good), over whole texts.

    A column named ``quality`` is replaced. A null, empty or blank text has
    quality 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in documents.columns if c != "quality"]
    schema = documents.select(*[f"`{c}`" for c in columns]).schema.add("quality", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = len(RULES)
        weights, of_rules, offset = np.split(shared.value, [-rules - 1, -1])
        for batch in batches:
            for first, last in textscan.slices([batch.column("text")]):
                part = batch.slice(first, last - first)
                texts = textscan.chunk(part.column("text"))
                _, mean = ngrams.mean_weights(textscan.chunk(ngrams.framed(part.column("text"))), weights, 0)
                values, words = measures(texts)
                quality = 1 / (1 + np.exp(np.clip(mean + values @ of_rules + offset, -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.where(words > 0, quality, 0.0))], [*part.schema.names, "quality"])

    return documents.select(*[f"`{c}`" for c in columns]).mapInArrow(run, schema)


def document_quality(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Quality of ``documents``, and whether they are good enough to keep."""
    documents = read_table(spark, warehouse, "documents").select("doc_id", "text")
    return quality_scores(documents, quality_model(documents)).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
