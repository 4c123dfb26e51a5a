"""Links between similar texts by one-permutation MinHash.

Every text's set of shingles is hashed once. The hash range is cut into equal
bins, the smallest hash of each bin is the signature, and an empty bin borrows
from bins that a fixed random order names for it (optimal densification). Bands
of signature values are bucket keys. A bucket of ``m`` texts gives ``m - 1``
candidates, a star around its smallest id, and each candidate is confirmed on
the full sets. Where a bucket's texts still belong to different components
after that, they are compared in square blocks of bounded size inside tasks, so
no link that shares a bucket is lost and no list of pairs is written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import textscan
from tillroll.llm.components import connected_components
from tillroll.llm.joins import having

# Most texts in each half of a block, and texts of blocks that are compared many at a time.
BLOCK = 256
SMALL = 8
# Bucket keys of lines are dealt into 4,096 slots, each sorted whole by one task, and sent about a million at a time.
SLOT_BITS = 12
SENT_KEYS = 1 << 20


@dataclass(frozen=True)
class Similarity:
    """When two texts count as similar, and how they are bucketed.

    A pair of the threshold similarity ``s`` is missed with probability
    ``(1 - s**band_size) ** bands``.
    """

    shingles: Callable[[textscan.Chunk, int], tuple[np.ndarray, np.ndarray]]
    shingle_size: int
    percent: int
    bands: int
    band_size: int

    @property
    def bin_bits(self) -> int:
        return (self.bands * self.band_size - 1).bit_length()


def borrow_order(bins: int) -> np.ndarray:
    """For each bin, all bins in a fixed random order."""
    return np.argsort(textscan.mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins), axis=1)


def signatures(keys: np.ndarray, rows: int, bin_bits: int, order: np.ndarray) -> np.ndarray:
    """Densified one-permutation signatures from sorted distinct keys; rows without keys stay zero."""
    slot = keys >> np.uint64(textscan.HASH_BITS - bin_bits)
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = slot[1:] != slot[:-1]
    found = np.zeros(rows << bin_bits, np.uint64)
    found[slot[fresh].astype(np.int64)] = keys[fresh] & np.uint64((1 << textscan.HASH_BITS) - 1)
    own = np.zeros(rows << bin_bits, dtype=bool)
    own[slot[fresh].astype(np.int64)] = True
    found, own = found.reshape(rows, -1), own.reshape(rows, -1)
    row, empty = np.nonzero(~own & own.any(axis=1)[:, None])
    for turn in range(1 << bin_bits):
        if not len(row):
            break
        lender = order[empty, turn]
        ready = own[row, lender]
        found[row[ready], empty[ready]] = found[row[ready], lender[ready]]
        row, empty = row[~ready], empty[~ready]
    return found


def bucket_keys(signs: np.ndarray, how: Similarity) -> np.ndarray:
    """One key per row and band."""
    values = signs[:, :how.bands * how.band_size].reshape(len(signs), how.bands, how.band_size)
    weights = textscan.mix(np.arange(1, how.band_size + 1, dtype=np.uint64))
    return textscan.mix((values * weights).sum(axis=2, dtype=np.uint64) + np.arange(how.bands, dtype=np.uint64)).view(np.int64)


def sketch(texts: DataFrame, how: Similarity) -> DataFrame:
    """Sketch the column ``text``.

    Returns the other columns and ``bands``, one bucket key per band,
    ``n_shingles`` and the set's identity ``set_a`` and ``set_b`` (null for an
    empty set).
    """
    kept = [field for field in texts.schema if field.name != "text"]
    names = [field.name for field in kept] + ["bands", "n_shingles", "set_a", "set_b"]
    made = (T.StructType([*kept]).add("bands", T.ArrayType(T.LongType()))
            .add("n_shingles", "long").add("set_a", "long").add("set_b", "long"))

    def identities(keys: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        value = keys << np.uint64(textscan.ROW_BITS)
        count = np.diff(bounds)
        columns = [pa.array(count)]
        for salt in (1, 2):
            sums = np.zeros(len(keys) + 1, np.uint64)
            np.cumsum(textscan.mix(value + np.uint64(salt)), out=sums[1:])
            columns.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), mask=count == 0))
        return columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = borrow_order(1 << how.bin_bits)
        for batch in batches:
            for piece in textscan.chunks(batch.column("text")):
                rows = len(piece.offsets) - 1
                keys = textscan.distinct_keys(*how.shingles(piece, how.shingle_size))
                buckets = bucket_keys(signatures(keys, rows, how.bin_bits, order), how)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * how.bands),
                                                  pa.array(buckets.ravel()))
                found = [batch.column(field.name).slice(piece.first, rows) for field in kept] + [listed]
                found += identities(keys, np.searchsorted(textscan.key_rows(keys), np.arange(rows + 1)))
                yield pa.RecordBatch.from_arrays(found, names)

    return texts.mapInArrow(run, made)


def confirmed(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) of text ids whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column("text_a"), batch.column("text_b")]
            for first, last in textscan.slices(sides):
                left, right = (textscan.distinct_keys(*how.shingles(
                    textscan.chunk(side.slice(first, last - first)), how.shingle_size)) for side in sides)
                rows = last - first
                both = np.bincount(textscan.key_rows(np.intersect1d(left, right, assume_unique=True)), minlength=rows)
                total = (np.bincount(textscan.key_rows(left), minlength=rows)
                         + np.bincount(textscan.key_rows(right), minlength=rows))
                same = (100 * both >= how.percent * (total - both)) & (both > 0)
                yield batch.select(["a", "b"]).slice(first, rows).filter(pa.array(same))

    with_left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _linked_in_block(block: pa.Table, how: Similarity) -> pa.Table:
    """Compare all texts of a block; each one tied to the first text of its group."""
    ids, first = np.unique(block.column("id").to_numpy(), return_index=True)
    texts = block.column("text").take(pa.array(first)).combine_chunks()
    sets = []
    for piece in textscan.chunks(texts):
        keys = textscan.distinct_keys(*how.shingles(piece, how.shingle_size))
        sets.append((textscan.key_rows(keys) + piece.first, keys & np.uint64((1 << textscan.HASH_BITS) - 1)))
    row, value = (np.concatenate(part) for part in zip(*sets))
    _, term, spread = np.unique(value, return_inverse=True, return_counts=True)
    shared = spread[term] > 1
    size = np.bincount(row, minlength=len(ids))
    row, term = row[shared], np.unique(term[shared], return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    row, term = row[order], term[order]
    both = np.zeros((len(ids), len(ids)), np.float32)
    terms = int(term.max(initial=-1)) + 1
    width = min(terms, 4096)
    for low in range(0, terms, max(width, 1)):
        part = slice(*np.searchsorted(term, [low, low + width]))
        held = np.zeros((len(ids), width), np.float32)
        held[row[part], term[part] - low] = 1
        both += held @ held.T
    similar = (100.0 * both >= how.percent * (size[:, None] + size[None, :] - both)) & (both > 0)
    np.fill_diagonal(similar, True)
    group = np.arange(len(ids))
    while True:
        lower = np.where(similar, group[None, :], len(ids)).min(axis=1)
        lower = np.minimum(lower, group[lower])
        if (lower == group).all():
            break
        group = lower
    tied = group != np.arange(len(ids))
    return pa.table({"a": ids[group[tied]], "b": ids[tied]})


def _linked_in_small_blocks(texts: pa.Array, ids: np.ndarray, block: np.ndarray, how: Similarity) -> pa.RecordBatch:
    """Compare the texts of many small blocks at once; rows of a block lie together.

    Texts that share a shingle are neighbours once all shingles are sorted by
    block and hash, so as many shifts as a block has rows count all pairs.
    """
    keys = textscan.distinct_keys(*how.shingles(textscan.chunk(texts), how.shingle_size))
    row = textscan.key_rows(keys)
    size = np.bincount(row, minlength=len(ids))
    place = np.arange(len(ids)) - np.searchsorted(block, block)
    order = np.lexsort((row, keys & np.uint64((1 << textscan.HASH_BITS) - 1), block[row]))
    row, value = row[order], (keys & np.uint64((1 << textscan.HASH_BITS) - 1))[order]
    both = np.zeros(len(ids) * SMALL, np.int64)
    for shift in range(1, SMALL):
        same = (value[shift:] == value[:-shift]) & (block[row[shift:]] == block[row[:-shift]])
        both += np.bincount(row[:-shift][same] * SMALL + place[row[shift:][same]], minlength=len(both))
    pair = np.flatnonzero(both)
    left, shared = pair // SMALL, both[pair]
    right = left - place[left] + pair % SMALL
    similar = 100 * shared >= how.percent * (size[left] + size[right] - shared)
    return pa.RecordBatch.from_arrays([pa.array(ids[left[similar]]), pa.array(ids[right[similar]])], ["a", "b"])


def block_starts(rows: pa.Table, names: tuple[str, ...] = ("bucket", "i", "j")) -> np.ndarray:
    keys = [rows.column(name).to_numpy() for name in names]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(fresh)


def whole_blocks(batches: Iterator[pa.RecordBatch], names: tuple[str, ...] = ("bucket", "i", "j")) -> Iterator[pa.Table]:
    """The rows of a sorted partition, cut between blocks only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        starts = block_starts(rows, names)
        if len(starts) > 1:
            # The last block may go on in the next batch.
            yield rows.slice(0, starts[-1])
            held = rows.slice(starts[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def linked_in_blocks(batches: Iterator[pa.RecordBatch], how: Similarity) -> Iterator[pa.RecordBatch]:
    """Compare the texts of every block (``bucket``, ``i``, ``j``) of a sorted partition."""
    def links(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(np.append(starts, len(rows)))
        for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            yield from _linked_in_block(rows.slice(start, size), how).to_batches()
        small = np.repeat(sizes <= SMALL, sizes)
        block = np.repeat(np.arange(len(starts)), sizes)[small]
        rows = rows.filter(pa.array(small)).combine_chunks()
        texts, ids = rows.column("text").combine_chunks(), rows.column("id").to_numpy()
        first = 0
        while first < len(ids):
            # Whole blocks of about a chunk's bytes, and always one at least.
            _, last = next(textscan.slices([texts.slice(first)]))
            last = max(int(np.searchsorted(block, block[min(first + last, len(ids) - 1)])) if first + last < len(ids) else len(ids),
                       int(np.searchsorted(block, block[first], side="right")))
            yield _linked_in_small_blocks(texts.slice(first, last - first), ids[first:last], block[first:last], how)
            first = last

    for rows in whole_blocks(batches):
        yield from links(rows, block_starts(rows))


def _by_slot(slot: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """For each column a binary value per slot, with the slot's numbers one after the other."""
    order = np.argsort(slot.astype(np.uint16), kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(slot.astype(np.int64), minlength=1 << SLOT_BITS))])
    return [pa.Array.from_buffers(pa.binary(), 1 << SLOT_BITS, [
        None, pa.py_buffer((ends * (column.nbytes // max(len(column), 1))).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(column[order]))]) for column in columns]


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_buckets(bucket: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates (``a``, ``b``) from the owners of bucket keys, and the bucket if it has more than a few texts."""
    order = np.argsort(bucket)
    bucket, owner = bucket[order], owner[order]
    same = np.zeros(len(bucket) + 1, dtype=bool)
    same[1:-1] = bucket[1:] == bucket[:-1]
    shared = same[1:] | same[:-1]
    bucket, owner = bucket[shared], owner[shared]
    order = np.lexsort((owner, bucket))
    bucket, owner = bucket[order], owner[order]
    fresh = np.ones(len(bucket), dtype=bool)
    fresh[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    bucket, owner = bucket[fresh], owner[fresh]
    _, first, size = np.unique(bucket, return_index=True, return_counts=True)
    centre, size = np.repeat(first, size), np.repeat(size, size)
    large = size > SMALL
    found = [(owner[centre[large]], owner[large], bucket[large])]
    for shift in range(1, SMALL):
        left = np.flatnonzero((bucket[shift:] == bucket[:-shift]) & ~large[shift:])
        found.append((owner[left], owner[left + shift], np.full(len(left), -1)))
    return tuple(np.concatenate(part) for part in zip(*found))


def line_candidates(lines: DataFrame, how: Similarity) -> DataFrame:
    """Pairs of short texts that share a bucket, and the signatures of all texts.

    ``id`` must follow from ``text``. A row is a pair (``a``, ``b``), or it has
    ``digits``, the lower half of the last byte of each signature value of the
    text ``a``. All pairs of a small bucket are listed. A larger one has its
    number in ``bucket`` and a row for each of its texts ``b``, with the
    smallest id as ``a``.

    Most keys are in no other text. So keys travel as packed numbers, and only
    shared ones become rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = borrow_order(1 << how.bin_bits)
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> pa.RecordBatch:
            ids, keys, digits = (np.concatenate(part) for part in zip(*held))
            held.clear()
            keys = keys.ravel().view(np.uint64)
            columns = _by_slot(keys >> np.uint64(64 - SLOT_BITS), (keys >> np.uint64(32 - SLOT_BITS)).astype(np.uint32),
                               np.repeat(ids, how.bands))
            columns += _by_slot(textscan.mix(ids.view(np.uint64)) >> np.uint64(64 - SLOT_BITS), ids, digits)
            return pa.RecordBatch.from_arrays([pa.array(np.arange(1 << SLOT_BITS, dtype=np.int32)), *columns],
                                              ["slot", "keys", "owners", "ids", "digits"])

        for batch in batches:
            ids, first = np.unique(batch.column("id").to_numpy(), return_index=True)
            for piece in textscan.chunks(batch.column("text").take(pa.array(first))):
                rows = len(piece.offsets) - 1
                signs = signatures(textscan.distinct_keys(*how.shingles(piece, how.shingle_size)), rows, how.bin_bits, order)
                low = signs.astype(np.uint8) & np.uint8(15)
                held.append((ids[piece.first:piece.first + rows], bucket_keys(signs, how), low[:, ::2] << np.uint8(4) | low[:, 1::2]))
            if sum(len(part[0]) for part in held) * how.bands >= SENT_KEYS:
                yield packed()
        if held:
            yield packed()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches, ("slot",)):
            keys = _numbers(rows.column("keys"), np.uint32)
            slot = np.repeat(rows.column("slot").to_numpy().astype(np.int64), pc.binary_length(rows.column("keys")).to_numpy() // 4)
            a, b, bucket = _shared_buckets(slot << 32 | keys, _numbers(rows.column("owners"), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(bucket, mask=bucket < 0),
                                              pa.nulls(len(a), pa.binary())], names)
            ids, first = np.unique(_numbers(rows.column("ids"), np.int64), return_index=True)
            digits = _numbers(rows.column("digits"), np.uint8).reshape(-1, 1 << how.bin_bits - 1)[first]
            ends = np.arange(len(ids) + 1, dtype=np.int32) << how.bin_bits - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(digits)])], names)

    names = ["a", "b", "bucket", "digits"]
    return (lines.select("id", "text").mapInArrow(pack, "slot int, keys binary, owners binary, ids binary, digits binary")
            .repartition("slot").sortWithinPartitions("slot")
            .mapInArrow(match, "a long, b long, bucket long, digits binary"))


def _digits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A binary column whose values are equally long, as a matrix of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _alike(left: np.ndarray, right: np.ndarray, how: Similarity) -> np.ndarray:
    """Whether signatures agree in at least half as many places as those of similar texts do on average.

    The number scatters by a tenth of all places in short texts, so fewer than
    1 in 300 pairs at the threshold fall below half, and rarer above it.
    Other values agree by chance in one place of 16, which is taken off.
    """
    differ = left ^ right
    agree = (differ < 16).sum(axis=-1) + (differ & np.uint8(15) == 0).sum(axis=-1)
    places = 2 * left.shape[-1]
    return 200 * (16 * agree - places) >= 15 * how.percent * places


def _alike_pairs(pairs: DataFrame, sketches: DataFrame, how: Similarity) -> DataFrame:
    """The distinct pairs (``a``, ``b``) whose signatures agree well enough to compare the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = _alike(_digits(batch.column("left")), _digits(batch.column("right")), how)
            yield batch.select(["a", "b"]).filter(pa.array(same))

    sides = [sketches.select(F.col("id").alias(key), F.col("digits").alias(name)) for key, name in (("a", "left"), ("b", "right"))]
    # Dealt by one end, equal pairs meet in the same task, and the first join needs no other shuffle.
    return (pairs.select("a", "b").repartition("a").distinct().join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long"))


def _with_alike_partner(tiles: DataFrame, sketches: DataFrame, how: Similarity) -> DataFrame:
    """The rows of blocks that have a row of another component with a similar signature in their block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_blocks(batches):
            digits, component = _digits(rows.column("digits")), rows.column("component").to_numpy()
            starts = block_starts(rows)
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
            kept = np.zeros(len(rows), dtype=bool)
            for shift in range(1, int(np.bincount(block).max(initial=0))):
                left = np.flatnonzero((block[shift:] == block[:-shift]) & (component[shift:] != component[:-shift]))
                left = left[_alike(digits[left], digits[left + shift], how)]
                kept[left] = kept[left + shift] = True
            yield from rows.select(["bucket", "i", "j", "id"]).filter(pa.array(kept)).to_batches()

    return (tiles.join(sketches.select("id", "digits"), "id").select("bucket", "i", "j", "id", "component", "digits")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(run, "bucket long, i int, j int, id long"))


def similar_components(sketches: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Components of similar texts.

    ``sketches`` has ``id`` and ``bands``, and ``texts`` has ``id`` and ``text``
    and may hold more rows. Rows with equal ids must be equal. Returns ``id`` and
    ``component`` of every text that is similar to another; ``component`` is the
    smallest id.
    """
    placed = sketches.select("id", F.explode("bands").alias("bucket"))
    # One shuffle: in id order the first text of a bucket is its centre, and a text without another beside it is alone.
    in_bucket = Window.partitionBy("bucket").orderBy("id")
    members = (placed.select("bucket", "id", F.first("id").over(in_bucket).alias("centre"), F.lead("id").over(in_bucket).alias("next"))
               .where("id <> centre OR id <> next").select("bucket", "id", "centre").distinct().checkpoint())
    stars = members.where("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    some = _stored_texts(texts, members.select("id"))
    found = connected_components(confirmed(stars, some, how))
    components = _with_late_links(found, _unsettled_tiles(members, found), some, how)
    some.unpersist()
    return components


def similar_lines(lines: DataFrame, how: Similarity) -> DataFrame:
    """``similar_components`` of many short texts (``id``, ``text``).

    Short texts share buckets by chance more often, so signatures are compared
    before texts are moved.
    """
    candidates = line_candidates(lines, how).persist(StorageLevel.MEMORY_AND_DISK)
    sketches = candidates.where("digits IS NOT NULL").select(F.col("a").alias("id"), "digits")
    pairs = _alike_pairs(candidates.where("a <> b"), sketches, how).checkpoint()
    some = _stored_texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    found = connected_components(confirmed(pairs, some, how))
    some.unpersist()
    members = candidates.where("bucket IS NOT NULL").select("bucket", F.col("b").alias("id"))
    tiles = _with_alike_partner(_unsettled_tiles(members, found), sketches, how).checkpoint()
    candidates.unpersist()
    some = _stored_texts(lines, tiles.select("id"))
    components = _with_late_links(found, tiles, some, how)
    some.unpersist()
    return components


def _stored_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of candidates, each once."""
    return having(texts, "id", ids.distinct().checkpoint()).dropDuplicates(["id"]).persist(StorageLevel.MEMORY_AND_DISK)


def _unsettled_tiles(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks of the buckets whose texts are not all in one component yet; two texts were compared already."""
    labelled = (members.join(found, "id", "left")
                .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    unsettled = (labelled.groupBy("bucket")
                 .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                      F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"), F.count("*").alias("members"))
                 .where("members > 2 AND low < high")
                 .groupBy("who", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return (labelled.join(unsettled, "bucket")
            .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("bucket", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _with_late_links(found: DataFrame, tiles: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The components ``found``, joined where texts of a block are similar."""
    late = (tiles.join(texts.select("id", "text"), "id").select("bucket", "i", "j", "id", "text")
            .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "id")
            .mapInArrow(lambda batches: linked_in_blocks(batches, how), "a long, b long"))
    tied = found.select(F.col("component").alias("a"), F.col("id").alias("b"))
    return connected_components(late.unionByName(tied))
