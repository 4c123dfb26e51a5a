"""Near-duplicate documents by MinHash over word shingles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textscan
from tillroll.llm.minhash import Similarity, similar_components, sketch
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table


def word_similarity(shingle_words: int = 5, percent: int = 80) -> Similarity:
    """Documents sharing at least ``percent`` of their distinct word shingles.

    At the default threshold a pair is missed with a probability of 3e-6, and
    rarer above it.
    """
    return Similarity(textscan.word_shingles, shingle_words, percent, bands=24, band_size=4)


def near_duplicates(documents: DataFrame, how: Similarity | None = None) -> DataFrame:
    """Group near-duplicate documents and mark the one to keep.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest ``doc_id`` reachable over links
    between similar documents) and ``kept`` (``doc_id = component_id``).

    Letters A-Z count as lower case; words lie between white space. A text
    with fewer words than a shingle is one shingle; a null, empty or blank text
    has none and is linked with nothing. Rows that repeat a ``doc_id`` with
    equal text get equal results. A row without ``doc_id`` is linked with
    nothing and has null in the last two columns.
    """
    how = how or word_similarity()
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = sketch(texts, how).checkpoint()
    # Copies share one set and are represented by the smallest id.
    sets = (sketches.where("id IS NOT NULL AND set_a IS NOT NULL")
            .groupBy("set_a", "set_b").agg(F.min("id").alias("first_id")))
    placed = (sketches.join(sets, ["set_a", "set_b"], "left")
              .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("first_id", "id")).alias("first_id"),
                      "set_a", "bands"))
    distinct_sets = placed.where("id = first_id AND set_a IS NOT NULL").select("id", "bands")
    components = similar_components(distinct_sets, texts.where("id IS NOT NULL"), how)
    return (placed.join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, 85 % in common."""
    return near_duplicates(read_table(spark, warehouse, "documents"), word_similarity(3, 85))
