"""Convert legacy ARC web archives to WARC files, and read WARC files."""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.frames import DENSE, map_batches, work_table

# Payloads of fewer bytes are always stored, however often they recur.
REVISIT_BYTES = 1000

_ARC = ("record_id string, uri string, date string, ip string, content_type string, head binary, payload binary, "
        "payload_digest string")
_WARC = ("record_type string, record_id string, refers_to string, uri string, date string, head string, "
         "payload binary, payload_digest string")


def arc_records(data: bytes, damaged: list[int] | None = None) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields by lower-case name, and body of each record of an ARC file.

    The file starts with a version block, whose last line names the fields of
    every header line after it: five in version 1, ten in version 2. The last
    field is the length of the body. After a header that cannot be read, or a
    body that is cut off, reading goes on at the next line that is a header;
    the offset of each such gap is added to ``damaged``.
    """
    damaged = [] if damaged is None else damaged
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at, names, lost = 0, None, False
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = _decoded(data[at:end]).strip("\r")
        values = line.split(" ")
        stop = end + 1 + int(values[-1]) if re.fullmatch("[0-9]{1,18}", values[-1]) else len(data) + 1
        body = data[end + 1:stop]
        if not line:
            stop = end + 1
        elif names is None and stop <= len(data):  # the version block itself
            names = body.decode("latin-1").strip().split("\n")[-1].strip("\r").lower().split(" ")
        elif names is None and re.fullmatch("url .* archive-length", line.lower()):
            names, stop = line.lower().split(" "), end + 1
        elif names and stop <= len(data) and (field := _header(names, values)):
            yield at, field, body
            lost = False
        else:
            if not lost:
                damaged.append(at)
            lost, stop = True, end + 1
        at = stop


def _decoded(line: bytes) -> str:
    """A header line: UTF-8 where it is valid, as addresses often are, else Latin-1."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _header(names: list[str], values: list[str]) -> dict[str, str] | None:
    """Fields of a header line, or None if it is none. Only the address may hold blanks."""
    extra = len(values) - len(names)
    field = dict(zip(names, [" ".join(values[:extra + 1]), *values[extra + 1:]])) if extra >= 0 else {}
    return field if re.fullmatch("[0-9]{4,14}", field.get("archive-date", "")) else None


def damaged_records(files: DataFrame) -> DataFrame:
    """Path of each ARC file with gaps, and how many it has; ``files`` as for ``read_arc``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                gaps: list[int] = []
                for _ in arc_records(content.as_py() or b"", gaps):
                    pass
                if gaps:
                    yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "damaged": [len(gaps)]})

    return map_batches(files.select("path", "content"), run, "path string, damaged long")


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the empty line after them, and the payload."""
    end = body.find(b"\r\n\r\n") if body.startswith(b"HTTP/") else -1
    return (b"", body) if end < 0 else (body[:end + 4], body[end + 4:])


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files given as path and content, as Spark's ``binaryFile`` source reads them.

    WARC identifiers are made from path and offset, so that a repeated
    conversion gives the same ones; times, types and SHA-1 digests are those
    that WARC asks for. Null and unreadable contents give no records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for at, field, body in arc_records(content.as_py() or b""):
                    head, payload = _split_http(body)
                    d = field["archive-date"].ljust(14, "0")
                    rows.append((f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>", field["url"],
                                 f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", field["ip-address"],
                                 field["content-type"], head, payload, base64.b32encode(sha1(payload).digest()).decode()))
                    size += len(body)
                    if size > 1 << 23:
                        yield _batch(rows, _ARC)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, _ARC)

    return map_batches(files.select("path", "content"), run, _ARC)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if kind == "binary" else pa.string()) for c, (_, kind) in zip(zip(*rows), fields)],
        [name for name, _ in fields])


def write_warc(records: DataFrame, path: str, prefer: Column, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``records`` (as of ``read_arc``) as gzipped WARC 1.0 files below ``path``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest ``prefer`` keeps the payload; the others become revisit
    records with their HTTP headers only. Equal values of ``prefer`` are told
    apart by the record's identifier.
    """
    # Written once, so that the choice of the kept records reads no payloads and nothing is parsed again.
    rows = work_table(records.withColumn("_order", F.struct(prefer.alias("by"), F.col("record_id").alias("id")))
                      .withColumn("_long", F.octet_length("payload") >= revisit_bytes), "warc", "records", **DENSE)
    kept = (rows.filter("_long").groupBy("payload_digest").agg(F.max("_order").alias("kept"), F.count(F.lit(1)).alias("n"))
            .filter("n > 1").select("payload_digest", "kept"))
    rows = rows.join(kept, "payload_digest", "left")
    revisit = F.col("_long") & F.col("kept").isNotNull() & (F.col("kept.id") != F.col("record_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    is_http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    profile = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("kept.id")), line("WARC-Profile", F.lit(profile))))
        .otherwise(""),
        line("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block.cast("string"), F.lit("\r\n"))
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 5000).text(path))


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by lower-case name and block of each record of a WARC file."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = {k.lower(): v for k, v in re.findall(r"([^:\r\n]+): *([^\r\n]*)", data[at:end].decode())}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, data[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files below ``path``; a revisit has a null payload and names its response in refers_to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, rows = content.as_py(), []
                for field, block in warc_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    head, payload = _split_http(block)
                    digest = field["warc-payload-digest"].removeprefix("sha1:")
                    if again := field["warc-type"] == "revisit":
                        payload = None
                    elif base64.b32encode(sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{field['warc-record-id']} does not match its digest")
                    rows.append(("revisit" if again else "response", field["warc-record-id"],
                                 field.get("warc-refers-to"), field["warc-target-uri"], field["warc-date"],
                                 head.decode("latin-1"), payload, base64.b32decode(digest).hex()))
                if rows:
                    yield _batch(rows, _WARC)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return map_batches(files.select("content"), run, _WARC)
