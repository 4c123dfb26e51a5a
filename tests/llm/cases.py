"""Small tables that the tests build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Documents with an extra column named like one that operators make."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, text, "en", "source", len(text or ""), "own") for i, text in zip(ids, texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 8))) for _ in range(words))


ODD_TEXTS = [None, "", " \n\t ", "a", "é", "𝒳 𝒴", "x" * 100_000, "a b " * 30_000, " ", "0"]
