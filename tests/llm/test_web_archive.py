"""Pages written to WARC archives and read back, and archives that are hard to cut."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from tickframe.llm.web_archive import GZIP_MAGIC, read_warc, write_warc
from tickframe.session import new_work_dir

PAGES = "page_id long, url string, html string, record_type string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture
def small_ranges(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def test_pages_come_back_and_repeats_revisit_the_last_copy(spark, small_ranges):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefé<>/ \r\n", k=400))
    html = {i: word() for i in range(40)} | {40 + i: "same" for i in range(30)} | {70: None, 71: "", 72: "a" * 17_000_000, 73: "WARC/1.1\r\n\r\n"}
    rows = [(i, f"http://x/{i}\r\nFake: y", h, "x") for i, h in html.items()] + [(5, None, html[5], "x"), (None, None, "same", "x")]
    path = new_work_dir(spark, "test-archive")
    write_warc(spark.createDataFrame(rows, PAGES).repartition(3), path)
    got = sorted(tuple(r) for r in read_warc(spark, path).drop("url").fillna(-1, ["page_id", "refers_to"]).collect())
    last = {}
    for i, h in html.items():
        last[h or ""] = i
    want = []
    for i, _, h, _ in rows:
        payload, first = (h or "").encode(), last[h or ""]
        revisit = i != first
        want.append(("revisit" if revisit else "response", -1 if i is None else i, first if revisit else -1, len(payload), digest(payload), None if revisit else payload))
    assert [(*r[:5], r[5] and bytes(r[5])) for r in got] == [(*r[:5], r[5] or None) for r in sorted(want, key=str)] or sorted(got, key=str) == sorted(want, key=str)


def test_short_payloads_are_never_revisits(spark):
    path = new_work_dir(spark, "test-archive")
    write_warc(spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], PAGES), path, least_bytes=3)
    assert {r.page_id: r.refers_to for r in read_warc(spark, path).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_magic_numbers_inside_records_and_damaged_members(spark, small_ranges, tmp_path):
    rng = random.Random(8)
    archive, want = b"", []
    for i in range(60):
        payload = b"".join(rng.choice([GZIP_MAGIC, rng.randbytes(90), gzip.compress(b"packed inside")]) for _ in range(rng.randrange(25)))
        record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(payload), payload)
        # Level 0 stores the payload as it is.
        pack = zlib.compressobj(level=rng.choice([0, 6]), wbits=31)
        member = pack.compress(record) + pack.flush()
        if i % 20 == 7:
            member = member[: len(member) // 2]
        else:
            want.append((i, payload))
        archive += member
    (tmp_path / "a.warc.gz.raw").write_bytes(archive)
    got = sorted((r.page_id, bytes(r.payload)) for r in read_warc(spark, str(tmp_path)).collect())
    assert got == want


def test_no_pages(spark):
    path = new_work_dir(spark, "test-archive")
    write_warc(spark.createDataFrame([], PAGES), path)
    assert read_warc(spark, path).count() == 0
