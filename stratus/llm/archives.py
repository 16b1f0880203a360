"""Write web pages to WARC archives that hold each payload once, and read such archives back."""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What ends a record; also the line separator with which Spark's text writer puts records into a file.
RECORD_END = "\r\n\r\n"
#: The profile that marks a revisit found by payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_headers(pages: DataFrame, smallest: int = 1000) -> DataFrame:
    """The pages with their payload (html, null as empty), its length, SHA-1 digest and the page it revisits.

    Among pages with equal payloads of at least smallest bytes, that with the largest page_id is the
    original and the others get its page_id in refers_to. Digests alone are grouped, in part before the
    shuffle; the join of pages to originals is a plain one, whose large partitions Spark splits. Copies of
    one row are all originals. Smaller payloads never meet: each keeps a key of its own.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    described = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1(F.col("payload").cast("binary"))})
    large = F.col("payload_bytes") >= smallest
    originals = (described.filter(large).groupBy(F.col("payload_digest").alias("shared_digest"))
                 .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    key = F.when(large, F.col("payload_digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))
    return (described.withColumn("shared_digest", key).join(originals, "shared_digest", "left")
            .withColumn("refers_to", F.when(F.col("original_id") != F.col("page_id"), F.col("original_id")))
            .drop("shared_digest", "original_id"))


def record_text(written_at: str) -> Column:
    """A WARC 1.1 record, without its end, of a page with payload_headers' columns: a response or a revisit."""
    revisit = F.col("refers_to").isNotNull()
    identity = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", identity),
        line("WARC-Date", F.lit(written_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">\r\n"))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")))


def write_archives(pages: DataFrame, path: str, written_at: dt.datetime | None = None, smallest: int = 1000) -> None:
    """Write one record per page into gzip-compressed WARC files below path, which must not exist yet.

    Pages whose payload another page holds become revisit records without payload. Input columns
    page_id, url and html; others are ignored, nulls are empty. Records are dated written_at, by default now.
    """
    date = (written_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    (payload_headers(pages, smallest).select(record_text(date).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _page_number(identity: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", identity or "")
    return int(found[1]) if found else None


def parse_archive(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of an uncompressed archive, one at a time."""
    while line := archive.readline():
        if line == b"\r\n":  # the end of the record before
            continue
        if not line.startswith(b"WARC/1."):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        fields = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.removeprefix(" ").rstrip("\r\n")
        block = archive.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(f"the archive ends within record {fields.get('warc-record-id')}")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives below path, whether compressed as a whole or record by record.

    Columns: page_id and refers_to (null for records that write_archives didn't write), record_id, record_date,
    url, record_type, payload_digest and payload. The payload of a revisit is null here (see resolve_revisits);
    that of a stored HTTP response comes without the HTTP header. A file is read by one task, record after record.
    """
    def row(fields: dict[str, str], block: bytes) -> tuple:
        kind = fields.get("warc-type")
        if kind == "response" and fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        digest = fields.get("warc-payload-digest")
        return (_page_number(fields.get("warc-record-id")), fields.get("warc-record-id"), fields.get("warc-date"), fields.get("warc-target-uri"),
                kind, digest and digest.removeprefix("sha1:"), _page_number(fields.get("warc-refers-to")), None if kind == "revisit" else block)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in parse_archive(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    rows.append(row(fields, block))
                    size += len(block)
                    if size > 4 << 20 or len(rows) == 10_000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names = ["page_id", "record_id", "record_date", "url", "record_type", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, record_id string, record_date string, url string, record_type string, "
                                   "payload_digest string, refers_to long, payload binary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each record's payload_bytes and digest of the full payload, revisits resolved to their responses.

    Only narrow columns are joined. The digest of a response is taken from the payload as read. An empty payload
    has 0 bytes; a revisit whose response is not among the records has a null payload_bytes.
    """
    narrow = records.select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"))
    responses = (narrow.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
                 .agg(F.max("own_bytes").alias("full_bytes")))
    return (narrow.withColumn("refers_to", F.col("refers_to")).join(responses, "refers_to", "left")
            .select("page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
