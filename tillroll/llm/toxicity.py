"""Scoring texts for toxicity by the subwords they are made of.

Every subword has a vector; the vectors of a passage are averaged and a linear
softmax turns the mean into a probability. Vectors and softmax are trained
together, so a misspelling that was never seen is judged by the pieces it
shares with known words. An insult can be one word of thousands, so a text is
read in passages of a few dozen words and scored by its most toxic one.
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


@dataclass(frozen=True)
class Training:
    """How the model is fitted; about ``sample`` labelled documents of each class are used."""

    sample: int = 2000
    buckets_log2: int = 18
    dimensions: int = 8
    passage_words: int = 16
    turns: int = 60
    # Step sizes of the vectors, the softmax and its offsets.
    rates: tuple[float, float, float] = (2000.0, 0.25, 0.25)


def _fit(texts: pa.Array, toxic: np.ndarray, share: float, how: Training) -> np.ndarray:
    """Weights of all subword buckets, then the slope and offset that turn a text's score into a probability.

    ``share`` is the share of toxic documents in the corpus the sample is from.
    """
    row, start, found = ngrams.bags(texts, how.buckets_log2, how.passage_words)
    size = np.diff(np.append(start, len(found)))
    row, start, size = row[size > 0], start[size > 0], size[size > 0]
    held = np.arange(len(texts)) % 5 == 0
    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 0.1, (1 << how.buckets_log2, how.dimensions))
    softmax = draw.normal(0, 0.35, (how.dimensions, 2))
    offset = np.zeros(2)
    speeds = [np.zeros_like(vectors), np.zeros_like(softmax), np.zeros_like(offset)]
    goal = toxic[row].astype(float)
    use = (~held[row]).astype(float)

    def logits() -> np.ndarray:
        weight = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
        return np.add.reduceat(weight[found], start) / size + offset[1] - offset[0]

    def best(values: np.ndarray) -> np.ndarray:
        top = np.full(len(texts), -30.0)
        np.maximum.at(top, row, values)
        return top

    for turn in range(how.turns if len(row) else 0):
        now = logits()
        if turn >= how.turns // 2:
            # Only passages that look toxic, or the most toxic one, still stand for a toxic document.
            use = np.where(held[row], 0.0, (goal == 0) | (now >= np.minimum(best(now)[row], 0)))
        weight = use * np.where(goal == 1, 0.5 / max((use * goal).sum(), 1), 0.5 / max((use * (1 - goal)).sum(), 1))
        error = weight * (1 / (1 + np.exp(-now)) - goal)
        by_bucket = np.bincount(found, np.repeat(error / size, size), len(vectors))
        slope = by_bucket @ vectors
        steps = (np.outer(by_bucket, softmax[:, 1] - softmax[:, 0]), np.stack([-slope, slope], axis=1),
                 np.array([-error.sum(), error.sum()]))
        for parameter, step, speed, rate in zip((vectors, softmax, offset), steps, speeds, how.rates):
            speed *= 0.9
            speed += step
            parameter -= rate * speed
    top = best(logits()) if len(row) else np.full(len(texts), -30.0)
    scale, shift = _calibrated(top[held], toxic[held], share)
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    return np.concatenate([weights, [scale, shift + scale * (offset[1] - offset[0])]]).astype(np.float32)


def _calibrated(score: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve from score to probability, fitted on texts held back from training."""
    if not len(score) or toxic.all() or not toxic.any():
        return 1.0, float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    score = np.maximum(score, -30)
    centre, width = score.mean(), score.std() + 1e-6
    inputs = np.stack([(score - centre) / width, np.ones(len(score))], axis=1)
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(score)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (weight * (chance - toxic)) + 1e-3 * curve * [1, 0]
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + np.diag([1e-3, 1e-9])
        curve = curve - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0] / width), float(curve[1] - curve[0] * centre / width)


def toxicity_model(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> np.ndarray:
    """Fit the model on the ``text`` of labelled ``documents``; ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).

    About ``how.sample`` documents of each class are used. They are chosen from
    ``labels`` alone, by a hash of ``doc_id`` below a limit that follows from the
    number of labels, so only their texts leave the table. They are fitted in one
    task; the driver gets the weights only. Without any labelled text all scores
    equal the share of toxic labels.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    limit = F.when(F.col("toxic") == 1, F.lit(hash_limit(how.sample, sizes.get(1, 0)))).otherwise(
        F.lit(hash_limit(how.sample, sizes.get(0, 0))))
    # A few thousand ids at every size of the table.
    chosen = labels.where(F.xxhash64("doc_id") <= limit).dropDuplicates(["doc_id"])
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["order", "doc_id"])
        weights = _fit(pa.array(frame["text"], pa.large_string()), frame["toxic"].to_numpy() == 1, share, how)
        return pd.DataFrame({"weights": [weights.tobytes()]})

    fitted = sample.withColumn("order", F.xxhash64("doc_id")).groupBy().applyInPandas(fit, "weights binary").first()
    if fitted is None:
        return np.concatenate([np.zeros(1 << how.buckets_log2), _calibrated(np.zeros(0), np.zeros(0), share)]).astype(np.float32)
    return np.frombuffer(fitted["weights"], np.float32)


def toxicity_scores(documents: DataFrame, model: np.ndarray, how: Training = Training()) -> DataFrame:
    """Add nothing but a score: one row (``doc_id``, ``score``) per input row, 0 to 1.

    Whole texts are read. A null, empty or blank text scores as one without any
    toxic passage. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, (scale, shift) = shared.value[:-2], shared.value[-2:].astype(float)
        for batch in batches:
            for first, last in textscan.slices([batch.column("text")]):
                part = batch.slice(first, last - first)
                piece = textscan.chunk(ngrams.framed(part.column("text")))
                row, mean = ngrams.mean_weights(piece, weights, how.passage_words)
                top = np.full(len(part), -np.inf)
                np.maximum.at(top, row, mean)
                score = 1 / (1 + np.exp(-np.clip(scale * top + shift, -50, 50)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Toxicity of ``documents``, learnt from ``labels`` without the quarter of documents held out for testing."""
    documents = read_table(spark, warehouse, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    labels = read_table(spark, warehouse, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity_model(documents, labels)
    return toxicity_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
