"""WARC archives: write pages as records, and read archives of any size back in parallel.

A record is a gzip member of its own, so an archive can be read from any of its
members on. Spark's text source deals out byte ranges and cuts them before each
gzip magic number; what follows one is a candidate, which counts only if it
unpacks to a record. The three bytes also occur inside compressed data, so a
candidate may be a piece of the record before it. A range owns the records that start in
it. Pieces whose record began in an earlier range are joined to it at the end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table
from tickframe.session import new_work_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
#: Pages with one payload are dealt over this many groups to find their first record.
SALTS = 256
RECORD = "record_type string, page_id long, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
PIECE = "path string, start long, number long, piece binary"


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the head of the response but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _members(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                pack = zlib.compressobj(wbits=31)
                member = pack.compress(_record(*page, date)) + pack.flush()
                # The writer ends each row with a zero. It is the last byte of a member
                # that unpacks to less than 16 MB; after a larger one it is padding.
                members.append(member.removesuffix(b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    return run


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``page_id`` with the same ``payload``, null for that page itself.

    Payloads shorter than ``least_bytes`` refer to nothing. Pages that share a
    payload are counted in groups first, so a payload of very many pages is
    spread over tasks.
    """
    key = pages.withColumns({"_digest": F.sha2("payload", 256), "_salt": F.pmod(F.xxhash64("page_id"), F.lit(SALTS))})
    groups = key.where(F.length("payload") >= least_bytes).groupBy("_digest", "_salt").agg(F.max("page_id").alias("_last"))
    last = groups.groupBy("_digest").agg(F.max("_last").alias("_first_copy"))
    known = groups.select("_digest", "_salt").join(last, "_digest")
    refers_to = F.when(F.col("_first_copy") != F.coalesce("page_id", F.col("_first_copy") - 1), F.col("_first_copy"))
    return key.join(known, ["_digest", "_salt"], "left").select(*pages.columns, refers_to.alias("refers_to"))


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as a record into gzipped WARC files in the folder ``path``.

    A payload is the html in UTF-8 (null is empty). Of equal payloads of at least
    ``least_bytes``, that with the largest ``page_id`` is a response and the others revisit
    it; rows that repeat this id are responses too, rows without an id revisit it.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    records = with_first_copies(rows, least_bytes).mapInArrow(_members(date), "member binary")
    records.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def parse_record(data: bytes) -> dict | None:
    """The fields of an unpacked record; None if it isn't one."""
    if not data.startswith(b"WARC/"):
        return None
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    block = rest[: int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    whole = fields.get("warc-type") != "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "page_id": number("warc-record-id"),
        "refers_to": number("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": len(payload) if whole else int(size[1]) if size else None,
        "payload_digest": _sha1(payload) if whole else fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload": payload if whole else None,
    }


class Members:
    """Puts members together from the pieces between magic numbers."""

    def __init__(self):
        self._reset()

    def _reset(self) -> None:
        self.open: list[tuple[int, bytes]] = []
        self.data: list[bytes] = []
        self.unpack = zlib.decompressobj(wbits=31)

    def _feed(self, piece: bytes) -> dict | bool:
        """The record that a piece completes; else whether the pieces so far can be the start of one."""
        try:
            self.data.append(self.unpack.decompress(piece))
            if self.unpack.eof:
                return parse_record(b"".join(self.data)) or False
            # The head of a record tells a member from data that looks like one.
            start = b"".join(self.data[:8])[:5]
            return b"WARC/".startswith(start)
        except (zlib.error, ValueError):
            return False

    def add(self, number: int, piece: bytes) -> tuple[list[dict], list[tuple[int, bytes]]]:
        """The records that a piece completes, and earlier pieces that turn out to begin none."""
        records, strays, waiting = [], [], [(number, piece)]
        while waiting:
            self.open.append(waiting.pop(0))
            found = self._feed(self.open[-1][1])
            if found is False:
                # What follows the first piece may still hold members.
                strays.append(self.open[0])
                waiting = self.open[1:] + waiting
                self._reset()
            elif found is not True:
                records.append(found)
                self._reset()
        return records, strays

    def finish(self) -> list[dict]:
        """The records behind a member that never ends."""
        records = []
        while self.open:
            rest = self.open[1:]
            self._reset()
            for piece in rest:
                records += self.add(*piece)[0]
        return records


FIELDS = [c.split()[0] for c in f"{RECORD}, {PIECE}".split(", ")]
SCHEMA = pa.schema(
    list(zip(FIELDS, [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.binary()], strict=True))
)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that lie between the cuts of a range, and the pieces left over at its ends."""
    members, at, number = Members(), ("", 0), 0
    left_over = lambda pieces: [{"path": at[0], "start": at[1], "number": n, "piece": p} for n, p in pieces]
    for batch in batches:
        rows = []
        for path, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (path, start) != at:
                rows += left_over(members.open)
                members, at, number = Members(), (path, start), 0
                if start == 0:
                    continue  # what comes before the first magic number
            number += 1
            records, strays = members.add(number, GZIP_MAGIC + piece)
            rows += records + left_over(strays)
        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    yield pa.RecordBatch.from_pylist(left_over(members.open), SCHEMA)


def _joined(pieces: pa.Table) -> pa.Table:
    """The records that reach from one range of a file into the next."""
    members, out = Members(), []
    for i, piece in enumerate(pieces.sort_by([("start", "ascending"), ("number", "ascending")]).column("piece").to_pylist()):
        out += members.add(i, piece)[0]
    return pa.Table.from_pylist(out + members.finish(), pa.schema(list(SCHEMA)[:7]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all gzipped WARC files in the folder ``path``.

    Returns ``record_type``, ``page_id``, ``refers_to``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-1 in
    base 32) and ``payload``. The digest of a response is that of the payload as read;
    a revisit has no payload and its digest and size are those it was written with. Members
    that are damaged, cut short or no WARC records are left out.
    """
    cut = spark.read.option("encoding", "ISO-8859-1").option("lineSep", GZIP_MAGIC.decode("latin-1")).text(path)
    pieces = cut.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    found = pieces.mapInArrow(_records, f"{RECORD}, {PIECE}")
    fields = [c.split()[0] for c in RECORD.split(", ")]
    across = found.where("path is not null").select("path", "start", "number", "piece").groupBy("path").applyInArrow(_joined, RECORD)
    return found.where("path is null").select(fields).unionByName(across)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and read them back: payload sizes, digests and which page repeats which."""
    path = new_work_dir(spark, "web-archive")
    write_warc(corpus_table(spark, tables_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
