"""Web archives (WARC 1.1): write pages as archive files and read them back.

A page becomes an HTTP response in chunked transfer coding. Blocks longer than
a segment are cut: the first segment is the ``response`` record itself, the
others are ``continuation`` records that name it as their origin. The reader
takes records in any order and from any file, groups segments by origin,
orders them by number, checks the total length and undoes the chunked coding.
A page with the same payload as an earlier one is written as a ``revisit``
record, which refers to that page instead of repeating its payload.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.workspace import Workspace
from tillroll.session import read_table

VERSION = "WARC/1.1"
SEGMENT_BYTES = 1 << 18
RECORDS_PER_FILE = 256
CHUNK_BYTES = 1 << 16
LEAST_REVISITED_BYTES = 100
_CRLF = "\r\n"

RECORDS = """record_id string, record_type string, target_uri string, refers_to string, payload_digest string,
 segment_number long, origin_id string, total_length long, block binary"""


def write_archive(pages: DataFrame, folder: str, date: datetime, id_column: str = "page_id") -> None:
    """Write one record per row of (id, url, html) to gzipped archive files in a new folder.

    A NULL html is an empty page, a NULL url is left out. Of pages with equal
    payloads of at least 100 bytes the one with the smallest id is written in
    full and the others refer to it; a NULL id is never referred to, so copies
    among NULL ids alone are all written in full. Repeated rows give repeated
    records. A record is named by its page and a random part; references give
    the page alone.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= LEAST_REVISITED_BYTES
    first = rows.where(large).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(first.select("digest", "first_id"), "digest", "left")
    revisit = F.coalesce(large & (F.col("id").isNull() | (F.col("id") != F.col("first_id"))) & F.col("first_id").isNotNull(), F.lit(False))
    length = F.octet_length("payload")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        F.when(revisit, F.concat(F.lit("Content-Length: "), length.cast("string"))).otherwise(F.lit("Transfer-Encoding: chunked")),
        F.lit(_CRLF * 2),
    ).cast("binary")
    block = F.when(revisit, http).otherwise(F.concat(http, chunked(F.col("payload"))))
    rows = rows.select("id", "url", "digest", "first_id", revisit.alias("revisit"), block.alias("block"), F.uuid().alias("own"))
    total = F.octet_length("block")
    numbers = F.sequence(F.lit(1), F.greatest(F.ceil(total / SEGMENT_BYTES), F.lit(1)).cast("int"))
    cut = rows.select("*", total.alias("total"), F.size(numbers).alias("segments"), F.explode(numbers).alias("number"))
    part = F.substring(F.col("block"), (F.col("number") - 1) * SEGMENT_BYTES + 1, F.lit(SEGMENT_BYTES))
    records = cut.withColumn("part", part).select(_record(date).cast("string").alias("value"))
    records.write.option("lineSep", _CRLF).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def chunked(payload: Column) -> Column:
    """The payload in chunked transfer coding."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(payload), F.lit(1)), F.lit(CHUNK_BYTES))

    def chunk(start: Column) -> Column:
        data = F.substring(payload, start, F.lit(CHUNK_BYTES))
        return F.concat(F.hex(F.octet_length(data)).cast("binary"), F.lit(_CRLF).cast("binary"), data, F.lit(_CRLF).cast("binary"))

    empty = F.lit(b"")
    data = F.aggregate(F.transform(starts, chunk), empty, lambda a, b: F.concat(a, b))
    return F.concat(F.when(F.octet_length(payload) > 0, data).otherwise(empty), F.lit(f"0{_CRLF * 2}").cast("binary"))


def _record(date: datetime) -> Column:
    """A whole record as bytes, without the last line break, which the writer adds."""

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(_CRLF))

    origin = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("none")), F.lit(":"), F.col("own"), F.lit(">"))

    first, nothing = F.col("number") == 1, F.lit("")
    kind = F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))
    own = F.when(first, origin).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    header = F.concat(
        F.lit(VERSION + _CRLF),
        line("WARC-Type", kind),
        line("WARC-Record-ID", own),
        line("WARC-Date", date.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")),
        F.when(F.col("url").isNotNull() & first, line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))).otherwise(nothing),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")))).otherwise(nothing),
        F.when(F.col("revisit"), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))).otherwise(nothing),
        F.when(F.col("segments") > 1, line("WARC-Segment-Number", F.col("number").cast("string"))).otherwise(nothing),
        F.when(~first, line("WARC-Segment-Origin-ID", origin)).otherwise(nothing),
        F.when(
            (F.col("segments") > 1) & (F.col("number") == F.col("segments")),
            line("WARC-Segment-Total-Length", F.col("total").cast("string")),
        ).otherwise(nothing),
        line("Content-Type", "application/http;msgtype=response"),
        line("Content-Length", F.octet_length("part").cast("string")),
        F.lit(_CRLF),
    )
    return F.concat(header.cast("binary"), F.col("part"), F.lit(_CRLF).cast("binary"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive files in a folder; see ``RECORDS`` for the columns."""
    files = spark.read.format("binaryFile").load(folder).select("content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.int64() if n in ("segment_number", "total_length") else pa.binary() if n == "block" else pa.string()) for n in
             ("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "segment_number", "origin_id", "total_length", "block")]
        )
        for batch in batches:
            for content in batch["content"]:
                rows = list(parse_records(content.as_py()))
                for start in range(0, len(rows), 64):
                    yield pa.RecordBatch.from_pylist(rows[start : start + 64], schema=schema)

    return map_batches(files, parse, RECORDS)


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one archive file, plain or gzipped. Content-Length alone says where a record ends."""
    if content.startswith(b"\x1f\x8b"):
        content = gzip.decompress(content)
    at = 0
    while (at := _skip_breaks(content, at)) < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").split(_CRLF)
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}: {lines[0][:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        at = end + 4 + int(fields["content-length"])
        if at > len(content):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": fields.get("warc-payload-digest"),
            "segment_number": number and int(number),
            "origin_id": fields.get("warc-segment-origin-id"),
            "total_length": total and int(total),
            "block": content[end + 4 : at],
        }


def _skip_breaks(content: bytes, at: int) -> int:
    while content[at : at + 2] == b"\r\n":
        at += 2
    return at


def reassemble(records: DataFrame) -> DataFrame:
    """Records with whole blocks: segments joined in order, and complete (their length is the stated total).

    ``complete`` is false where segments are missing, repeated or of the wrong
    length; the block then holds what there is. Only records that were cut are
    shuffled.
    """
    keep = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "block"]
    whole = records.where("segment_number is null").select(*keep, F.lit(True).alias("complete"))
    parts = records.where("segment_number is not null").withColumn("origin", F.coalesce("origin_id", "record_id"))
    joined = parts.groupBy("origin").agg(
        F.array_sort(F.collect_list(F.struct("segment_number", "block"))).alias("segments"),
        F.max("total_length").alias("total"),
        *(F.max(F.when(F.col("origin_id").isNull(), F.col(c))).alias(c) for c in keep[1:-1]),
    )
    numbers = F.transform("segments", lambda s: s["segment_number"])
    block = F.aggregate(F.transform("segments", lambda s: s["block"]), F.lit(b""), lambda a, b: F.concat(a, b))
    joined = joined.select(F.col("origin").alias("record_id"), *keep[1:-1], block.alias("block"), numbers.alias("numbers"), "total")
    in_order = F.col("numbers") == F.sequence(F.lit(1).cast("long"), F.size("numbers").cast("long"))
    complete = F.coalesce(in_order & (F.octet_length("block") == F.col("total")), F.lit(False))
    return whole.union(joined.select(*keep, complete.alias("complete")))


def decode_responses(records: DataFrame) -> DataFrame:
    """The payloads of response and revisit records, transfer coding undone.

    Returns record_id, record_type, target_uri, refers_to, payload (NULL for a
    revisit), payload_bytes and payload_digest (bare SHA-256). A revisit gives
    the size and digest that it states. ``complete`` is false where the block was
    incomplete, its chunked coding broken, or its digest another than stated.
    """
    names = ["record_id", "record_type", "target_uri", "refers_to"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found = [http_payload(block) for block in part["block"].to_pylist()]
                revisit = [kind == "revisit" for kind in part["record_type"].to_pylist()]
                sizes = [stated if old else len(data) for (data, stated, _), old in zip(found, revisit, strict=True)]
                payloads = [None if old else data for (data, _, _), old in zip(found, revisit, strict=True)]
                sound = [ok and good for ok, (_, _, good) in zip(part["complete"].to_pylist(), found, strict=True)]
                columns = [pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), part["payload_digest"], pa.array(sound, pa.bool_())]
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in names), *columns], [*names, "payload", "payload_bytes", "stated", "complete"]
                )

    schema = ", ".join([*(f"{n} string" for n in names), "payload binary, payload_bytes long, stated string, complete boolean"])
    decoded = map_batches(records.where("record_type in ('response', 'revisit')"), decode, schema)
    stated = F.regexp_replace("stated", "^sha256:", "")
    digest = F.coalesce(F.sha2("payload", 256), stated)
    sound = F.col("complete") & F.coalesce(digest == stated, F.lit(True))
    return decoded.select(*names, "payload", "payload_bytes", digest.alias("payload_digest"), sound.alias("complete"))


def http_payload(block: bytes) -> tuple[bytes, int | None, bool]:
    """(payload, stated Content-Length, whether it is sound) of an HTTP response."""
    head, found, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    stated = fields.get(b"content-length")
    if fields.get(b"transfer-encoding", b"").lower() != b"chunked":
        return body, int(stated) if stated else None, bool(found)
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size <= 0:
            return b"".join(parts), None, size == 0
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return b"".join(parts), None, False
        at += 2


def query_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and report each page's payload."""
    work = Workspace(spark, "web-archive")
    folder = f"{work.folder}/archive"
    write_archive(read_table(spark, tables_dir, "pages"), folder, datetime(2024, 1, 1, tzinfo=timezone.utc))
    found = decode_responses(reassemble(read_records(spark, folder)))

    def page(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)[:>]", 1).try_cast("long")

    return found.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )
