"""Equal documents, found by sorting their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

# Splitters of the sort hold so many characters of a text, besides its checksum and id.
START_CHARS = 32

RUN_SCHEMA = "doc_id long, text_sha256 string, place int, first_id long, leads boolean, size long, at_edge boolean"


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # In a text of single-byte characters the faster function changes the same letters.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, upper, lower))


def equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each sorted text with the one before it; equal neighbours form a run.

    Of a run that goes on in the next batch only ids and one text are held.
    """
    place = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    last_text = last_hash = None
    at_edge = True

    def rows(ids: pa.Array, hashes: pa.Array, starts: np.ndarray, at_edge: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        leads = np.zeros(len(ids), dtype=bool)
        leads[starts] = True
        return pa.RecordBatch.from_arrays(
            [ids, hashes, pa.array(np.full(len(ids), place, np.int32)), ids.take(pa.array(np.repeat(starts, sizes))),
             pa.array(leads), pa.array(np.repeat(sizes, sizes)), pa.array(np.full(len(ids), at_edge))],
            ["doc_id", "text_sha256", "place", "first_id", "leads", "size", "at_edge"])

    def closed_run(at_edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(open_ids)
        return rows(ids, pa.repeat(pa.scalar(last_hash, pa.string()), len(ids)), np.zeros(1, np.int64), at_edge)

    for batch in batches:
        if not len(batch):
            continue
        ids, hashes, texts = (batch.column(name) for name in ("doc_id", "text_sha256", "text"))
        fresh = np.ones(len(batch), dtype=bool)
        fresh[0] = texts[0].as_py() != last_text
        fresh[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(fresh)
        if not len(starts):
            open_ids.append(ids)
            continue
        first, last = int(starts[0]), int(starts[-1])
        open_ids.append(ids.slice(0, first))
        if last_text is not None:
            yield closed_run(at_edge)
            at_edge = False
        if at_edge and last > first:
            # The very first run of this place ends within the batch.
            second = int(starts[1])
            yield rows(ids.slice(first, second - first), hashes.slice(first, second - first), np.zeros(1, np.int64), True)
            at_edge, starts, first = False, starts[1:], second
        if last > first:
            yield rows(ids.slice(first, last - first), hashes.slice(first, last - first), starts[:-1] - first, False)
        open_ids = [ids.slice(last)]
        last_text, last_hash = texts[len(texts) - 1].as_py(), hashes[len(texts) - 1].as_py()
    if last_text is not None:
        yield closed_run(True)


def exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents with equal texts and mark the one to keep.

    Texts are equal if they are the same once A-Z are in lower case; a null text
    counts as empty. ``keep`` names the row that stays: that with the
    ``smallest`` or the ``largest`` ``doc_id``. Other columns are ignored.

    Returns one row per input row: ``doc_id``, ``keep_id`` (``doc_id`` of the row
    that stays), ``group_size``, ``kept`` (true for one row of each group, also if
    rows repeat a ``doc_id``) and ``text_sha256``. Rows without ``doc_id`` count as
    members; one of them stays only if none of its group has an id.

    The texts are sorted across the cluster by their start, checksum and id, so
    equal ones are neighbours, and whole neighbours are compared. As ids take part
    in the sort, a text copied a million times is spread over several tasks; the
    at most two runs per task that may go on in another one are joined
    afterwards.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    checkpoint_dir(documents.sparkSession)
    first_kept = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    texts = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
             .withColumn("text_sha256", F.sha2("text", 256)).withColumn("start", F.substring("text", 1, START_CHARS)))
    order = [F.col("start").asc(), F.col("text_sha256").asc(), first_kept]
    # Stored, as another run of the sort may cut the texts at other places.
    runs = (texts.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "text_sha256", "text").mapInArrow(equal_neighbours, RUN_SCHEMA).checkpoint())
    split = (runs.where("leads AND at_edge").groupBy("text_sha256")
             .agg(F.sum("size").alias("all_size"), F.min("place").alias("first_place"),
                  F.min_by("first_id", "place").alias("all_first"), F.count("*").alias("pieces")).where("pieces > 1"))
    return runs.join(F.broadcast(split), "text_sha256", "left").select(
        "doc_id", F.when(F.col("pieces").isNull(), F.col("first_id")).otherwise(F.col("all_first")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("leads") & F.coalesce(F.col("place") == F.col("first_place"), F.lit(True))).alias("kept"), "text_sha256")


def equal_documents(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Groups of equal ``documents``; the latest copy, that with the largest ``doc_id``, stays."""
    return exact_duplicates(read_table(spark, warehouse, "documents"), keep="largest")


EQUAL_DOCUMENTS_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
