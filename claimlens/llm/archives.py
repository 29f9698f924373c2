"""Convert legacy ARC web archives to WARC archives, and read those.

An ARC file begins with a record that names its version and the fields of its
header lines; every record then has one such line, ending in the length of its
content. Conversion gives each record what its WARC equivalent needs: a stable
identifier, a timestamp in ISO form, a type and a payload digest. Of records
with equal payloads the first is kept whole, and the others become revisits
that refer to it.

Archives are gzip files, read line by line through Spark's text source, so they
can lie in any store that Spark reads, and a task holds little more than the
longest record of its files.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of an ARC header line by version of the file.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD = [("archive", pa.int64()), ("position", pa.int64()), ("truncated", pa.bool_()), ("head", pa.binary()), ("payload", pa.binary()),
          ("payload_digest", pa.string())]
RECORD_DDL = "archive bigint, position bigint, truncated boolean, head binary, payload binary, payload_digest string"
ARC = pa.schema([*RECORD, ("version", pa.int32()), *((name, pa.string()) for name in ("url", "ip", "date", "content_type"))])
ARC_DDL = RECORD_DDL + ", version int, url string, ip string, date string, content_type string"
WARC = pa.schema([*RECORD, ("fields", pa.map_(pa.string(), pa.string()))])
WARC_DDL = RECORD_DDL + ", fields map<string, string>"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records are handed back to Spark in batches of about this many bytes.
BATCH_BYTES = 4 << 20

# Copies of a frequent payload look up the first one in this many parts.
PARTS = 16


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the archives under ``path`` in order, with a number for its file and where its split begins."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.xxhash64("_metadata.file_path").alias("archive"), F.col("_metadata.file_block_start").alias("begin"),
                       F.col("value").cast("binary").alias("line"))


class RecordReader:
    """Cuts the bytes of one archive into records by their declared lengths.

    ``find_header(buffer, start)`` returns (end of the header, header, content
    length) of the next record, or None if more bytes are needed. A record that
    the archive breaks off is returned as far as it goes.
    """

    def __init__(self, find_header: Callable):
        self.find_header = find_header
        self.buffer = bytearray()
        self.header = None

    def feed(self, data: bytes, last: bool = False) -> Iterator[tuple[object, bytes, bool]]:
        self.buffer += data
        start = 0
        while True:
            if self.header is None:
                found = self.find_header(self.buffer, start)
                if found is None:
                    break
                start, header, length = found
                self.header = header, length
            header, length = self.header
            whole = len(self.buffer) - start >= length
            if not whole and not last:
                break
            yield header, bytes(self.buffer[start : start + length]), not whole
            self.header = None
            start += length
        del self.buffer[:start]


class ArcHeaders:
    """Finds ARC header lines, whose fields depend on the version that the file names first."""

    def __init__(self):
        self.version = 1

    def __call__(self, buffer: bytearray, start: int) -> tuple[int, dict, int] | None:
        while (end := buffer.find(b"\n", start)) >= 0:
            line = bytes(buffer[start:end]).decode("utf-8", "replace").rstrip("\r")
            start = end + 1
            if line.startswith("filedesc://") and line.rpartition(" ")[2].isdigit():
                # The version, on which the fields of this line depend too, begins the content.
                if (after := buffer.find(b"\n", start)) < 0:
                    return None
                version = bytes(buffer[start:after]).split(b" ")[0]
                self.version = int(version) if version.isdigit() and int(version) in ARC_FIELDS else 1
            names = ARC_FIELDS[self.version]
            # Addresses may hold spaces, the other fields do not.
            values = line.rsplit(" ", len(names) - 1)
            if len(values) == len(names) and values[-1].isdigit():
                return start, dict(zip(names, values), version=self.version), int(values[-1])
        return None


def warc_header(buffer: bytearray, start: int) -> tuple[int, dict, int] | None:
    """The next WARC header: its fields with lower-case names."""
    begin = buffer.find(b"WARC/", start)
    end = buffer.find(b"\r\n\r\n", begin) if begin >= 0 else -1
    if end < 0:
        return None
    lines = bytes(buffer[begin:end]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    return end + 4, fields, int(length) if length.isdigit() else 0


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """(status line and headers with the blank line behind them, payload); other content is payload alone."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := content.find(mark)) >= 0]
    if not ends:
        return content, b""
    at, size = min(ends)
    return content[: at + size], content[at + size :]


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parsed(lines: DataFrame, new_finder: Callable[[], Callable], to_row: Callable[[dict], dict], schema: pa.Schema, ddl: str) -> DataFrame:
    """One row per record of all archives in ``lines``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, object, bytes, bool]]:
        reader, archive, position = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            files = batch["archive"].to_numpy()
            edges = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
            for start, end in zip(edges, edges[1:]):
                if int(files[start]) != archive:
                    if reader:
                        for record in reader.feed(b"", last=True):
                            yield archive, position, *record
                            position += 1
                    if batch["begin"][start].as_py():
                        raise ValueError("an archive was split between tasks: compress it with gzip")
                    reader, archive, position = RecordReader(new_finder()), int(files[start]), 0
                part = batch["line"].slice(start, end - start)
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part), pa.scalar(b"\n", pa.binary()))
                for record in reader.feed(joined[0].as_py() + b"\n"):
                    yield archive, position, *record
                    position += 1
        if reader:
            for record in reader.feed(b"", last=True):
                yield archive, position, *record
                position += 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for archive, position, header, content, truncated in records(batches):
            head, payload = split_http(content)
            rows.append(to_row(header) | {"archive": archive, "position": position, "truncated": truncated, "head": head,
                                          "payload": payload, "payload_digest": payload_digest(payload)})
            size += len(content)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return lines.mapInArrow(parse, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files under ``path``.

    ``head`` holds the HTTP status line and headers (empty for other content),
    ``payload`` what follows. Lines that are no valid header are passed over.
    An empty folder gives no rows.
    """
    return _parsed(_lines(spark, path), ArcHeaders, dict, ARC, ARC_DDL)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``; ``fields`` has its header by lower-case name."""
    return _parsed(_lines(spark, path), lambda: warc_header, lambda header: {"fields": header}, WARC, WARC_DDL)


def http_field(name: str, head: str = "head") -> Column:
    """A field of the HTTP headers in ``head``, or null."""
    found = F.regexp_extract(F.col(head).cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))


def _identifiers(records: DataFrame, key: Column) -> DataFrame:
    """``records`` with ``key``, a stable ``record_id``, the WARC ``type`` and the date in ISO form."""
    name = F.md5(F.concat_ws(" ", "archive", "position", "url", "date", "payload_digest"))
    parts = [F.substring(name, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    digits = F.rpad(F.regexp_replace("date", "[^0-9]", ""), 14, "0")
    iso = F.date_format(F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    kind = (F.when(F.startswith(F.col("url"), F.lit("filedesc://")), "warcinfo")
            .when(F.length("head") > 0, "response").otherwise("resource"))
    return records.withColumns({"key": key.cast("string"), "order": key, "record_id": F.concat_ws("-", *parts), "type": kind,
                                "iso_date": F.coalesce(iso, F.lit("1970-01-01T00:00:00Z"))})


def _revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """(record_id, first) for every response with the payload of an earlier one, ``first`` in the order of the keys."""
    payloads = (records.filter((F.col("type") == "response") & (F.length("payload") >= min_bytes))
                .select("payload_digest", F.length("payload").alias("size"), "record_id",
                        F.struct(F.col("order").isNull().alias("unordered"), "order", "record_id", "key", "url", "iso_date").alias("own")))
    repeated = (payloads.groupBy("payload_digest", "size").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
                .select("payload_digest", "size", "first", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")))
    return (payloads.withColumn("part", F.pmod(F.hash("record_id"), F.lit(PARTS))).join(repeated, ["payload_digest", "size", "part"])
            .filter(F.col("record_id") != F.col("first.record_id")).select("record_id", "first"))


def _warc_texts(records: DataFrame) -> DataFrame:
    """Column ``value``: each record as it stands in a WARC file, but for the line breaks behind it."""
    info, revisit = F.col("type") == "warcinfo", F.col("first").isNotNull()
    about = F.concat(F.lit("description: converted from an ARC file\r\nisPartOf: "), F.regexp_replace("url", "^filedesc://", ""), F.lit("\r\n"))
    blocks = records.withColumn("block", F.when(info, about.cast("binary")).when(revisit, F.col("head")).otherwise(F.concat("head", "payload")))
    size = F.length("payload").cast("string")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise(F.col("type")),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">")),
        "WARC-Date": F.col("iso_date"),
        "WARC-Target-URI": F.when(~info, F.col("url")),
        "WARC-IP-Address": F.when(~info, F.col("ip")),
        "WARC-Payload-Digest": F.when(~info, F.concat(F.lit("sha1:"), "payload_digest")),
        "WARC-Truncated": F.when(F.col("truncated"), "unspecified"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<urn:uuid:"), "first.record_id", F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.col("first.iso_date"),
        # Fields of our own: the record's key, the key of the response it refers to, and the length of its whole payload
        "X-Key": F.when(~info, F.col("key")),
        "X-Refers-To-Key": F.col("first.key"),
        "X-Payload-Length": F.when(~info, size),
        "Content-Type": (F.when(info, "application/warc-fields").when(F.col("type") == "response", "application/http; msgtype=response")
                         .otherwise(F.col("content_type"))),
        "Content-Length": F.length("block").cast("string")}
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    return blocks.select(F.concat(header.cast("binary"), F.lit(b"\r\n\r\n"), "block").cast("string").alias("value"))


def convert(spark: SparkSession, source: str, target: str, key: Column | None = None, min_bytes: int = 0) -> None:
    """Write the ARC files under ``source`` as WARC files in the new folder ``target``.

    Of responses with equal payloads of at least ``min_bytes`` bytes, that with
    the smallest ``key`` (by default the date) stays a response; the others are
    written as revisits of it. ``key`` is an expression over ``read_arc``'s
    columns and is kept in the field ``X-Key``. Ties go by record id.
    """
    records = _identifiers(read_arc(spark, source), key if key is not None else F.col("date"))
    whole = records.join(_revisits(records, min_bytes), "record_id", "left")
    _warc_texts(whole).write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(target)
