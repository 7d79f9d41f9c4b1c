"""ARC files of both versions become WARC files that give every payload back."""

import hashlib
import random

from pyspark.sql import functions as F

from touchline.llm import warc
from touchline.llm.warc import arc_records, damaged_records, read_arc, read_warc, write_warc
from touchline.session import new_output_path

V1 = b"URL IP-address Archive-date Content-type Archive-length\n"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def _arc(version, bodies):
    """A made-up ARC file."""
    names = V1 if version == 1 else V2
    intro = b"%d 0 test\n" % version + names
    out = b"filedesc://a.arc 0.0.0.0 20040102030405 text/plain " + (b"" if version == 1 else b"200 - - 0 a.arc ")
    out += b"%d\n" % len(intro) + intro + b"\n"
    for i, body in enumerate(bodies):
        out += b"http://x.org/a b/%d 1.2.3.4 20040102030405 text/html " % i
        out += (b"" if version == 1 else b"200 - - 0 a.arc ") + b"%d\n" % len(body) + body + b"\n"
    return out


def test_round_trip(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    long, accents = b"l" * 1500, "é\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n".encode() * 60
    first, second = [head + long, head + b"s", head + b"s", b"no http"], [head + long, head + accents, head, head + long]
    files = spark.createDataFrame([("a", _arc(1, first)), ("b", _arc(2, second)), ("c", None), ("d", b"cut off"),
                                   ("e", b"")], "path string, content binary")
    path = new_output_path(spark, "test", "warc")
    write_warc(read_arc(files), path, F.col("record_id"))
    rows = read_warc(spark, path).collect()
    assert len(rows) == 8 and {r.date for r in rows} == {"2004-01-02T03:04:05Z"}
    assert all(r.uri.startswith("http://x.org/a b/") for r in rows)
    stored = {r.record_id: r for r in rows if r.record_type == "response"}
    again = [r for r in rows if r.record_type == "revisit"]
    assert len(again) == 2 and all(bytes(stored[r.refers_to].payload) == long for r in again)
    assert max([*again, stored[again[0].refers_to]], key=lambda r: r.record_id).record_type == "response"
    assert sorted(bytes(r.payload) for r in stored.values()) == sorted([long, b"s", b"s", b"no http", accents, b""])
    assert all(hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in stored.values())


def test_a_cut_off_record_ends_the_file():
    assert len(list(arc_records(_arc(1, [b"one", b"two"])[:-3]))) == 1


def test_reading_goes_on_after_damaged_headers(spark):
    # Deliberately corrupted for the test: a length that is no number, and a header with too few fields.
    whole = _arc(1, [b"one", b"two\nlines", b"three", b"four"])
    bad = whole.replace(b"text/html 9\n", b"text/html ?\n").replace(b"1.2.3.4 20040102030405 text/html 5\n", b"5\n")
    assert [body for _, _, body in arc_records(bad)] == [b"one", b"four"]
    no_version = whole.replace(b"text/plain ", b"text/plain x")
    assert [body for _, _, body in arc_records(no_version)] == [b"one", b"two\nlines", b"three", b"four"]
    files = spark.createDataFrame([("a", whole), ("b", bad[:-3] + b"\n")], "path string, content binary")
    assert [tuple(r) for r in damaged_records(files).collect()] == [("b", 1)]


def test_addresses_outside_ascii():
    arc = _arc(1, [b"one"])
    for address, want in ("http://x.org/é".encode(), "http://x.org/é"), ("http://x.org/é".encode("latin-1"), "http://x.org/é"):
        assert [f["url"] for _, f, _ in arc_records(arc.replace(b"http://x.org/a b/0", address))] == [want]


def test_empty_table(spark):
    path = new_output_path(spark, "test", "warc")
    write_warc(read_arc(spark.createDataFrame([], "path string, content binary")), path, F.col("record_id"))
    assert read_warc(spark, path).count() == 0


def test_the_work_table_takes_much_less_room_than_the_payloads(spark, monkeypatch):
    tables, write = [], warc.work_table
    monkeypatch.setattr(warc, "work_table", lambda *a, **options: tables.append(write(*a, **options)) or tables[-1])
    rng = random.Random(5)
    bodies = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=3000)).encode() for _ in range(20)]
    files = spark.createDataFrame([("a", _arc(1, bodies))], "path string, content binary")
    write_warc(read_arc(files), new_output_path(spark, "test", "warc"), F.col("record_id"))
    stored = spark.read.format("binaryFile").load(tables[0].inputFiles()).agg(F.sum("length")).first()[0]
    assert stored < 0.3 * sum(map(len, bodies))
