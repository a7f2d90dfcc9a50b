"""Write pages as WARC archives, and put their records together again.

Each page becomes an HTTP response in chunked transfer framing. A response
that is longer than ``SEGMENT_BYTES`` is cut into a first record and
continuation records, as the WARC standard has it; these may lie anywhere in
an archive. Reading groups them by the id of their origin, orders them by
segment number and compares their length with the stated total before the
framing is taken off. A page whose payload another page already holds is
written as a revisit record without the payload.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.shared_files import new_file, open_file
from topicflow.session import fresh_path

SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8_192
#: Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 1_000
_BATCH_BYTES = 4 << 20
_CRLF = b"\r\n"

RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("segment", pa.int32()), ("origin", pa.string()), ("total_length", pa.int64()), ("block", pa.binary())])
RECORD_COLUMNS = ("record_id string, type string, payload_digest string, refers_to string, "
                  "segment int, origin string, total_length bigint, block binary")


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + 2 * _CRLF + block + 2 * _CRLF


def chunked(payload: bytes) -> bytes:
    parts = (payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """Take the chunked framing off; damaged framing raises an error."""
    parts, at = [], 0
    while True:
        line = framed.index(_CRLF, at)
        size, at = int(framed[at:line].partition(b";")[0], 16), line + 2
        if not size:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != _CRLF:
            raise ValueError("a chunk does not end where it should")
        parts.append(framed[at:at + size])
        at += size + 2


def page_records(page: dict, number: str, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response in segments.

    ``number`` tells apart rows that repeat a page_id.
    """
    name = "" if page["page_id"] is None else page["page_id"]
    record_id, payload = f"<urn:page:{name}#{number}>", page["payload"]
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    fields = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["original"] is not None:
        yield record(fields | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{page['original']}>",
                               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                     head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for k, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        last = at + SEGMENT_BYTES >= len(block)
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}-{k}>", "WARC-Date": date,
                      "WARC-Segment-Number": k, "WARC-Segment-Origin-ID": record_id,
                      "WARC-Segment-Total-Length": len(block) if last else None}, block[at:at + SEGMENT_BYTES])


def with_originals(pages: DataFrame) -> DataFrame:
    """Add payload, digest and, for pages that repeat a long payload, the page that holds it.

    Of equal payloads the page with the largest id is the original.
    """
    read = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    repeated = (read.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
                .groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("original"))
                .where("n > 1").select("digest", "original"))
    return read.join(repeated, "digest", "left").withColumn("original", F.expr("nullif(original, page_id)"))


def write_warcs(pages: DataFrame, folder: str) -> list[str]:
    """Write pages (page_id, url, payload, digest, original) as one archive for each partition."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        name = f"{folder}/pages-{part:05d}.warc.gz"
        with new_file(name) as out:
            for batch in batches:
                for page in batch.to_pylist():
                    for written in page_records(page, f"{part}-{n}", date):
                        packer = zlib.compressobj(1, wbits=31)
                        out.write(packer.compress(written) + packer.flush())
                    n += 1
        yield pa.record_batch({"name": [name]})

    return [r.name for r in pages.mapInArrow(write, "name string").collect()]


def parsed(source: gzip.GzipFile) -> Iterator[dict]:
    """The records of one archive."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := source.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = source.read(length)
        if len(block) < length:
            raise ValueError("an archive ends within a record")
        number, total = (fields.get(f"warc-segment-{x}") for x in ("number", "total-length"))
        yield {"record_id": fields["warc-record-id"], "type": fields["warc-type"], "block": block,
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "refers_to": fields.get("warc-refers-to"), "segment": number and int(number),
               "origin": fields.get("warc-segment-origin-id") or (number and fields["warc-record-id"]),
               "total_length": total and int(total)}


def read_records(spark: SparkSession, names: list[str]) -> DataFrame:
    """All records of the named archives, one task for each archive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch["name"].to_pylist()):
            with open_file(name) as raw, gzip.GzipFile(fileobj=raw) as source:
                rows, size = [], 0
                for row in parsed(source):
                    rows.append(row)
                    size += len(row["block"]) + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)))
    return files.mapInArrow(read, RECORD_COLUMNS)


def reassembled(records: DataFrame) -> DataFrame:
    """Whole records: segments are joined in order of their numbers, once their total length is right.

    A record that lacks a segment, or whose length is wrong, stops the job.
    """
    segments = records.where("segment is not null").groupBy("origin").agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "payload_digest", "refers_to")),
        F.max("total_length").alias("total_length"), F.count("*").alias("n"), F.max("segment").alias("last"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    block = F.aggregate("parts.block", F.lit(b""), lambda done, part: F.concat(done, part))
    whole = segments.withColumn("block", block).select(
        F.col("origin").alias("record_id"), "type", "payload_digest", "refers_to",
        F.when((F.col("n") == F.col("last")) & (F.octet_length("block") == F.col("total_length")), F.col("block"))
        .otherwise(F.raise_error(F.concat(F.lit("segments are missing or damaged: "), "origin"))).alias("block"))
    return records.where("segment is null").select(*whole.columns).union(whole)


def http_payload(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Length and SHA-1 of each HTTP message's payload; a message without a body has only its stated length."""
    kind = pa.struct([("n", pa.int64()), ("digest", pa.string())])
    for blocks in batches:
        found = []
        for block in blocks:
            head, _, body = block.as_buffer().to_pybytes().partition(2 * _CRLF)
            stated = re.search(rb"\r\ncontent-length: *(\d+)", head, re.I)
            if re.search(rb"\r\ntransfer-encoding: *chunked", head, re.I):
                body = unchunked(body)
            found.append({"n": int(stated[1]) if stated and not body else len(body), "digest": hashlib.sha1(body).hexdigest()})
        yield pa.array(found, kind)


def read_pages(records: DataFrame) -> DataFrame:
    """The page behind each whole record, with the size and digest of its full payload.

    A response whose payload does not have the digest that its record states
    stops the job.
    """
    payload = F.arrow_udf(http_payload, "struct<n:bigint,digest:string>")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)", 1)
    found = reassembled(records).select("record_id", "type", "payload_digest", "refers_to", payload("block").alias("payload"))
    return found.select(
        page("record_id").try_cast("bigint").alias("page_id"),
        F.col("payload.n").alias("payload_bytes"),
        F.when((F.col("type") == "revisit") | (F.col("payload.digest") == F.col("payload_digest")), F.col("payload_digest"))
        .otherwise(F.raise_error(F.concat(F.lit("a payload is damaged: "), "record_id"))).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").try_cast("bigint").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the archives that all pages were written to.

    A null html is an empty payload. Pages without an id come back without
    one, and repeated ids as often as they occur.
    """
    pages = with_originals(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    names = write_warcs(pages, fresh_path(spark, "warc"))
    return read_pages(read_records(spark, names))
