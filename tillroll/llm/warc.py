"""Web archives (WARC 1.1) as a Spark data source.

``spark.read.format("warc")`` plans partitions of whole files. Conditions on
``record_type``, ``target_uri`` and ``record_id`` are checked against a
record's headers before its payload is touched. Archives written here state in
each gzip member how long it is, so that an unwanted record is skipped without
decompressing it; in other archives it is decompressed and dropped.

Paths are opened with PyArrow's file systems, on the driver and in tasks alike:
they may be local, ``file:``, ``hdfs:``, ``s3:``, ``gs:`` or ``abfs:``.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, warc_date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "warc_date": "WARC-Date", "refers_to": "WARC-Refers-To"}
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Archives that one task wrote, still in the staging folder."""

    names: list[str]


def _line(name: str, value: str) -> bytes:
    """A header line; control characters are escaped so that they cannot end it."""
    return f"{name}: {re.sub('[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n".encode()


def encode_record(row: dict) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers only, with the length of the full payload."""
    payload = row["payload"] or b""
    digest = row["payload_digest"] or hashlib.sha1(payload).hexdigest()
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if row["record_type"] != "revisit":
        block += payload
    lines = [b"WARC/1.1\r\n", *(_line(name, row[key]) for key, name in _HEADERS.items() if row[key] is not None),
             _line("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
             b"Content-Type: application/http; msgtype=response\r\n", _line("Content-Length", str(len(block))), b"\r\n"]
    record = b"".join([*lines, block, b"\r\n\r\n"])
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = 24 + len(body) + 8
    return b"".join([b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0", struct.pack("<II", total, len(record)), body,
                     struct.pack("<II", zlib.crc32(record), len(record))])


def _headers(record: bytes) -> dict[str, str]:
    lines = record.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _members(stream, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the wanted records of a gzipped archive."""
    at, end = 0, stream.size()
    while at < end:
        stream.seek(at)
        start = stream.read(1 << 14)
        size = struct.unpack("<I", start[16:20])[0] if start[3:4] == b"\x04" and start[12:16] == b"sl\x08\0" else None
        unpack = zlib.decompressobj(31)
        record = unpack.decompress(start)
        while b"\r\n\r\n" not in record and not unpack.eof:
            more = stream.read(1 << 14)
            if not more:
                raise ValueError("archive ends inside a record's headers")
            record += unpack.decompress(more)
        head, _, rest = record.partition(b"\r\n\r\n")
        headers = _headers(head)
        needed = wanted(headers)
        if size and not needed:
            at += size
            continue
        parts = [rest]
        while not unpack.eof:
            more = stream.read(1 << 20)
            if not more:
                raise ValueError("archive ends inside a record")
            more = unpack.decompress(more)
            if needed:
                parts.append(more)
        at = stream.tell() - len(unpack.unused_data)
        if needed:
            yield headers, b"".join(parts)[:int(headers["content-length"])]


def _plain(stream, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the wanted records of an archive that is not compressed."""
    at, end = 0, stream.size()
    while at < end:
        stream.seek(at)
        head = b""
        while b"\r\n\r\n" not in head:
            more = stream.read(1 << 12)
            if not more:
                raise ValueError("archive ends inside a record's headers")
            head += more
        text = head.partition(b"\r\n\r\n")[0]
        headers, body = _headers(text), at + len(text) + 4
        size = int(headers["content-length"])
        if wanted(headers):
            stream.seek(body)
            yield headers, stream.read(size)
        at = body + size + 4


class WarcReader(DataSourceReader):
    """Reads archives of a folder, or one archive."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.conditions: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters):
        for condition in filters:
            name = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            if name in _HEADERS and isinstance(condition, EqualTo):
                self.conditions.append((_HEADERS[name].lower(), "in", (condition.value,)))
            elif name in _HEADERS and isinstance(condition, In):
                self.conditions.append((_HEADERS[name].lower(), "in", tuple(condition.value)))
            elif name in _HEADERS and isinstance(condition, StringStartsWith):
                self.conditions.append((_HEADERS[name].lower(), "prefix", (condition.value,)))
            else:
                yield condition

    def partitions(self):
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if found.type == fs.FileType.Directory:
            found = files.get_file_info(fs.FileSelector(root))
        found = [f for f in (found if isinstance(found, list) else [found])
                 if f.is_file and re.search(r"\.warc(\.gz)?$", f.base_name) and f.base_name[0] not in "._"]
        groups: list[list[str]] = []
        size = FILE_BYTES
        for file in sorted(found, key=lambda f: f.path):
            if size + file.size > FILE_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [Files(group) for group in groups] or [Files([])]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, values in self.conditions:
            value = headers.get(name)
            if value is None or not (value in values if kind == "in" else value.startswith(values)):
                return False
        return True

    def read(self, partition):
        files, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                            for name, kind in (part.split() for part in SCHEMA.split(", "))])
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as stream:
                for headers, block in (_members if path.endswith(".gz") else _plain)(stream, self._wanted):
                    row = {key: headers.get(name.lower()) for key, name in _HEADERS.items()}
                    digest = headers.get("warc-payload-digest", "")
                    if digest.startswith("sha1:"):
                        row["payload_digest"] = base64.b32decode(digest[5:]).hex()
                    http = headers.get("content-type", "").startswith("application/http")
                    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    stated = _headers(head).get("content-length", "")
                    revisit = row["record_type"] == "revisit"
                    row["payload_bytes"] = int(stated) if revisit and stated.isdigit() else len(payload)
                    row["payload"] = payload if self.with_payload and not revisit else None
                    rows.append(row)
                    held += len(payload)
                    if held > BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes archives to a staging folder and moves them into place when all tasks are done."""

    def __init__(self, path: str):
        self.path, self.staging = path, f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator):
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(f"{root}/{self.staging}", recursive=True)
        names, stream = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if stream is None:
                        names.append(f"records-{uuid.uuid4().hex}.warc.gz")
                        stream = files.open_output_stream(f"{root}/{self.staging}/{names[-1]}", compression=None)
                    stream.write(encode_record(row))
                    if stream.tell() >= FILE_BYTES:
                        stream.close()
                        stream = None
        finally:
            if stream is not None:
                stream.close()
        return Written(names)

    def commit(self, messages):
        files, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            for name in message.names if message else []:
                files.move(f"{root}/{self.staging}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages):
        files, root = fs.FileSystem.from_uri(self.path)
        if files.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            files.delete_dir(f"{root}/{self.staging}")


class WarcSource(DataSource):
    """Options: the path, and ``payload`` (``false`` reads headers only)."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("existing archives are never replaced; write to another folder or append")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_records(pages: DataFrame, smallest: int = 1000) -> DataFrame:
    """Records for ``pages`` (``page_id``, ``url``, ``html``), in the schema that the source writes.

    Of pages with equal content of at least ``smallest`` bytes, the one with
    the largest ``page_id`` is a ``response``; the others are ``revisit``
    records that refer to it. All other pages are responses. A null page is
    empty. Rows that repeat a ``page_id`` are told apart by nothing and treated
    alike; rows without one are responses. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = (pages.select("page_id", "url", payload.alias("payload"))
             .withColumn("payload_digest", F.sha1("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    copies = (named.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest", "payload_bytes")
              .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("page_id") < F.col("response_id")

    def name(page: str):
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    return named.join(copies, ["payload_digest", "payload_bytes"], "left").select(
        F.coalesce(name("page_id"), F.concat(F.lit("<urn:digest:"), "payload_digest", F.lit(">"))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit("1970-01-01T00:00:00Z").alias("warc_date"), F.when(revisit, name("response_id")).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Write ``pages`` as web archives in the shared checkpoint folder, and read back what they hold."""
    use_warc(spark)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/pages-{uuid.uuid4().hex}"
    archive_records(read_table(spark, warehouse, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)

    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1)

    digest = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(page("record_id").try_cast("long").alias("page_id"), "payload_bytes",
                          digest.alias("payload_digest"), "record_type",
                          page("refers_to").try_cast("long").alias("refers_to"))
