"""Web archives (WARC 1.1): writing pages with their copies left out, and reading in parallel.

An uncompressed archive can be split among tasks only where a record begins,
and payloads may hold text that looks like a beginning.  ``read_archives``
therefore follows the chain of records from the start of each file, in a
number of steps that grows with the logarithm of the file's size.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sunledger.llm.storage import located, stored

MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a response, or as a revisit of the page that has the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_NAME}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, least_revisit_bytes: int = 0, file_bytes: int = 1 << 30) -> list[str]:
    """Write every page (page_id, url, html) to archives in ``folder`` and return their paths.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one
    with the greatest page_id is stored in full and the others refer to it.  A
    new file starts beyond ``file_bytes``.  Repeated tasks write new files;
    only those of attempts that succeeded are returned.

    A null html is an empty payload and a null url an empty address.  A page
    without page_id has an empty record name and is never referred to.
    Repeated rows of the greatest page_id are all stored in full.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    copies = (rows.filter(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("holder")), None).otherwise(F.col("holder"))
    rows = rows.join(stored(copies, "page-copies"), "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches):
        files, base = located(folder)
        sink, name, size = None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None:
                    name, size = f"{uuid.uuid4().hex}.warc", 0
                    sink = files.open_output_stream(f"{base}/{name}")
                data = record(page_id, url, html.encode(), refers_to, date)
                sink.write(data)
                size += len(data)
                if size >= file_bytes:
                    sink.close()
                    sink = None
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return sorted(f"{folder}/{r.name}" for r in rows.mapInArrow(write, "name string").collect())  # one row per file


class Head(NamedTuple):
    fields: dict[str, str]
    block: int  # where the record's block starts in the file
    next: int   # where the record after it starts


class Archive:
    """Reads records at given places of one file."""

    def __init__(self, path: str):
        files, at = located(path)
        self._file = files.open_input_file(at)
        self.size = self._file.size()

    def read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def head(self, at: int) -> Head | None:
        """The header of the record at a place; None if no whole record can start there."""
        data, length = b"", 4096
        while (end := data.find(b"\r\n\r\n")) < 0:
            if len(data) >= self.size - at:
                return None
            data, length = self.read(at, length), length * 4
        if not MAGIC.match(data):
            return None
        lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]+", length):
            return None
        head = Head(fields, at + end + 4, at + end + 4 + int(length) + 4)
        return head if head.next <= self.size else None

    def records(self, start: int, end: int) -> Iterator[Head]:
        """The chain of records from one that starts at ``start`` up to ``end``."""
        while start < end and (head := self.head(start)):
            yield head
            start = head.next


def _candidates(batches):
    """For each place that looks like a record: where its chain leaves the range."""
    for batch in batches:
        for number, path, low, high in zip(*(c.to_pylist() for c in batch.columns)):
            archive = Archive(path)
            data = archive.read(low, high - low + 10)
            leaves: dict[int, int] = {}
            for match in reversed(list(MAGIC.finditer(data))):
                at = low + match.start()
                if at < high and (head := archive.head(at)):
                    leaves[at] = leaves.get(head.next, head.next)  # a broken chain ends at no candidate
            n = len(leaves)
            yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(leaves.keys(), pa.int64()),
                                              pa.array(leaves.values(), pa.int64()), pa.array([high] * n, pa.int64()),
                                              pa.array([number] * n, pa.int32())],
                                             ["path", "at", "next", "high", "range"])


def chain_starts(spark: SparkSession, paths: list[str], range_bytes: int) -> DataFrame:
    """The first true record in each range of the files, as path, at and the range's end ``high``.

    Each range has a partition of its own, as its few bytes here stand for much reading.

    Tasks look through one range each and give for every candidate the place
    where its chain leaves the range.  Those pointers are joined with
    themselves, so that each round doubles their reach, while the places
    reached from the start of a file are kept.  A candidate inside a payload
    is never reached.
    """
    sizes = [(path, Archive(path).size) for path in paths]
    ranges = [(path, low, min(low + range_bytes, size)) for path, size in sizes for low in range(0, size, range_bytes)]
    numbered = [(i, *r) for i, r in enumerate(ranges)]
    tasks = spark.createDataFrame(numbered, "range int, path string, low long, high long").repartitionById(max(1, len(ranges)), F.col("range"))
    found = stored(tasks.mapInArrow(_candidates, "path string, at long, next long, high long, range int"), "archive-candidates")
    pointers = found.select("path", "at", "next")
    reached = found.filter("at = 0").select("path", "at")
    for _ in range(max((size // range_bytes for _, size in sizes), default=0).bit_length()):
        ahead = reached.join(pointers, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.union(ahead).distinct(), "archive-reached")
        further = pointers.select("path", F.col("at").alias("next"), F.col("next").alias("after"))
        pointers = stored(pointers.join(further, ["path", "next"]).select("path", "at", F.col("after").alias("next")), "archive-pointers")
    starts = found.join(reached, ["path", "at"]).repartitionById(max(1, len(ranges)), F.col("range"))
    return starts.select("path", "at", "high")


def read_archives(spark: SparkSession, paths: list[str], *, range_bytes: int = 64 << 20) -> DataFrame:
    """Read the pages back from archives that ``write_archives`` or other tools wrote.

    Files are read in ranges of ``range_bytes``, each by its own task.  What
    follows the first broken record of a file is not read.

    Returns page_id (null for records not named by ``write_archives``), url,
    record_type, payload (null for revisits), payload_bytes and payload_digest
    of the full payload, and refers_to.
    """
    def read(batches):
        for batch in batches:
            for path, at, high in zip(*(c.to_pylist() for c in batch.columns)):
                archive = Archive(path)
                rows, size = [], 0
                for head in archive.records(at, high):
                    rows.append(_page(archive, head))
                    size += head.next - head.block
                    if size > 8 << 20:
                        yield _pages(rows)
                        rows, size = [], 0
                yield _pages(rows)

    return chain_starts(spark, paths, range_bytes).mapInArrow(read, PAGES)


PAGES = ("page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")
_ARROW_PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def _page(archive: Archive, head: Head) -> tuple:
    fields = head.fields
    kind = fields.get("warc-type", "")
    named = [re.fullmatch(f"<{RECORD_NAME}([0-9-]+)>", fields.get(f, "")) for f in ("warc-record-id", "warc-refers-to")]
    page_id, refers_to = (int(m[1]) if m else None for m in named)
    if kind == "revisit":
        length = fields.get("payload-length")
        return (page_id, fields.get("warc-target-uri"), kind, None, int(length) if length else None,
                fields.get("warc-payload-digest", "").removeprefix("sha1:"), refers_to)
    block = archive.read(head.block, head.next - 4 - head.block)
    payload = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page_id, fields.get("warc-target-uri"), kind, payload, len(payload), digest, refers_to


def _pages(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _ARROW_PAGES]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW_PAGES)], schema=_ARROW_PAGES)
