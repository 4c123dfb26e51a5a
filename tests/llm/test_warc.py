"""Web archives written and read back."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from tillroll.llm.warc import WarcReader, archive_records, use_warc


def test_round_trip_revisits_and_header_predicates(spark, scratch_dir):
    use_warc(spark)
    big = "é\r\n\r\n" * 400
    # Addresses made up for the test; one tries to add a header line.
    pages = [(1, "http://a.example/\r\nWARC-Type: x", big), (2, None, big), (3, "http://b.example/", "small"),
             (4, "http://b.example/2", "small"), (5, "http://c.example/", None), (6, "http://d.example/", ""), (9, "http://a.example/3", big)]
    frame = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, record_type string")
    path = os.path.join(scratch_dir, "archive")
    archive_records(frame).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    rows = {r.record_id: r for r in records.collect()}
    assert len(rows) == len(pages)
    for page, url, html in pages:
        row, data = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:9>") if page in (1, 2) else ("response", None))
        assert row.payload == (None if page in (1, 2) else data)
    assert rows["<urn:page:1>"].target_uri == "http://a.example/%0D%0AWARC-Type: x"
    revisits = records.where("record_type = 'revisit' AND target_uri LIKE 'http://a%'")
    assert [r.record_id for r in revisits.collect()] == ["<urn:page:1>"]
    assert records.where(F.col("record_type").isin("response")).count() == 5
    headers = spark.read.format("warc").option("payload", "false").load(path)
    assert headers.where("payload IS NOT NULL").count() == 0 and headers.count() == len(pages)
    # Any gzip reader can read them, and other writers' archives are read too.
    name = next(f for f in os.listdir(path) if f.endswith(".gz"))
    with gzip.open(os.path.join(path, name)) as file:
        plain = file.read()
    os.mkdir(other := os.path.join(scratch_dir, "other"))
    with open(os.path.join(other, "a.warc"), "wb") as file:
        file.write(plain)
    with open(os.path.join(other, "b.warc.gz"), "wb") as file:
        file.write(b"".join(gzip.compress(b"WARC/1.1" + part) for part in plain.split(b"WARC/1.1")[1:]))
    reader = WarcReader(other, True)
    found = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]
    assert len(found) == 2 * plain.count(b"WARC/1.1") and found[0]["payload_digest"]


def test_no_pages(spark, scratch_dir):
    use_warc(spark)
    path = os.path.join(scratch_dir, "none")
    archive_records(spark.createDataFrame([], "page_id long, url string, html string")).write.format("warc").mode("append").save(path)
    assert spark.read.format("warc").load(path).count() == 0
