"""Write web pages as WARC archives and read archives in parallel byte ranges.

Every record is a gzip member of its own.  A reading task gets a byte range of a
file, looks for the first gzip header in it that opens a WARC record, and then
reads record after record.  It owns those that start inside its range, whatever
their length, so each record is read exactly once.

Pages with equal, sufficiently long payloads are stored once: the one with the
largest id is a ``response``, the others are ``revisit`` records that name it and
keep the payload's digest and length.

Archives are written and read through ``pyarrow.fs``, which takes the URIs of local,
HDFS and object storage.  A task writes under a name of its own attempt and renames
the file at the end, so repeated attempts leave one whole archive.

Defined results: a null payload is empty; a null URL has no target line; rows that
repeat a page are records of their own; a page without an id may revisit another but
is never revisited; an empty table gives archives without records.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtone.llm.storage import new_folder, stored

SHORTEST_SHARED = 1000
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 18
GZIP = b"\x1f\x8b\x08"
DATE = "1970-01-01T00:00:00Z"
PAGE = "urn:page:"


def mark_revisits(pages: DataFrame, shortest: int = SHORTEST_SHARED) -> DataFrame:
    """``page_id, url, payload, refers_to``: ``refers_to`` names the page that keeps an equal payload, if another does."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.when(F.octet_length("payload") >= shortest, F.sha1("payload")))
    shared = rows.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    other = ~F.col("page_id").eqNullSafe(F.col("keeper"))
    return rows.join(stored(shared.select("digest", "keeper"), "shared-payloads"), "digest", "left").select(
        "page_id", "url", "payload", F.when(other, F.col("keeper")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit keeps the response's HTTP head without the payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        body += payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", DATE),
            ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
            ("WARC-Target-URI", None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)),
            ("WARC-Payload-Digest", "sha1:" + hashlib.sha1(payload).hexdigest()),
            ("WARC-Refers-To", None if refers_to is None else f"<{PAGE}{refers_to}>"),
            ("WARC-Profile", refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n") + packer.flush()


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` rows, one archive per task; returns ``path, size`` of the archives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        attempt, size = f"{base}/.{name}-{uuid4().hex}", 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    member = record(*row)
                    size += len(member)
                    out.write(member)
        store.move(attempt, f"{base}/{name}")
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "size"])

    return stored(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string, size long"),
                  "archives")


class Members:
    """Gzip members of a file from a position on; what was read beyond a member is kept for the next."""

    def __init__(self, file: pa.NativeFile, position: int):
        self.file, self.position, self.ahead = file, position, b""
        file.seek(position)

    def _more(self) -> bytes:
        taken, self.ahead = self.ahead or self.file.read(READ_BYTES), b""
        return taken

    def find_record(self, end: int) -> bool:
        """Move to the first member before ``end`` that opens a WARC record."""
        window = self._more()
        while self.position < end:
            at = window.find(GZIP)
            if at < 0 or len(window) - at < 1024:  # keep a header that is cut off by the window's end
                kept = max(0, len(window) - len(GZIP) + 1) if at < 0 else at
                more = self.file.read(READ_BYTES)
                self.position, window = self.position + kept, window[kept:] + more
                at = window.find(GZIP)
                if at < 0 and not more:
                    return False
                if at < 0:
                    continue
            self.position, window = self.position + at, window[at:]
            try:
                if zlib.decompressobj(31).decompress(window[:1024], 5) == b"WARC/":
                    self.ahead = window
                    return self.position < end
            except zlib.error:
                pass
            self.position, window = self.position + 1, window[1:]
        return False

    def read(self) -> bytes:
        """The next member's content, empty at the end of the file."""
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            taken = self._more()
            if not taken:
                if parts:
                    raise EOFError(f"the archive ends inside a record at byte {self.position}")
                return b""
            parts.append(unpack.decompress(taken))
            self.position += len(taken)
        self.ahead = unpack.unused_data
        self.position -= len(self.ahead)
        return b"".join(parts)


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC fields, HTTP fields (names in lower case) and payload."""
    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    head, _, rest = content.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of all records.

    Length and digest are those of the payload itself where the record has it,
    and those that the record states for a revisit, whose payload is null.
    """
    ranges = archives.where(F.col("size") > 0).select("path", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def rows(path: str, start: int, end: int) -> Iterator[tuple]:
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_file(name) as file:
            members = Members(file, start)
            if not members.find_record(end):
                return
            while members.position < end and (content := members.read()):
                warc, http, payload = parse_record(content)
                revisit = warc["warc-type"] == "revisit"
                yield (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                       _page(warc.get("warc-refers-to")), int(http["content-length"]) if revisit else len(payload),
                       warc["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                       None if revisit else payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = []
                for row in rows(path, start, min(size, start + range_bytes)):
                    found.append(row)
                    if len(found) == 256:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True), kinds)), names)
                        found = []
                if found:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True), kinds)), names)

    tasks = max(1, ranges.count())
    return ranges.repartition(min(tasks, 10_000)).mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "payload binary")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages as archives in ``folder`` (a new one in the shared folder by default) and read them back."""
    folder = folder or new_folder(pages.sparkSession, "warc")
    return read_archives(pages.sparkSession, write_archives(mark_revisits(pages), folder))
