"""Web archives (WARC) written and read by Spark, split inside files.

**Writing.**  Every page becomes one record in a gzip member of its own, so a
record can be read without those before it.  Of pages with equal payloads of
some length, one keeps the payload as a ``response``; the others are
``revisit`` records that refer to it and hold headers only.

**Reading.**  Spark cuts files into byte ranges.  A task scans its range for the
gzip magic number and owns the records that start inside, reading past the
range's end where needed.  The magic number also occurs within compressed data,
so each candidate is tested by unpacking it: a member must decode to a WARC
header, and one that is not complete takes the candidates behind it.  The few
records that such a chance match splits at the end of a range are put together
from both ranges.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged
from panelspark.session import shared_dir
from panelspark.sources.tables import read_table

#: Payloads from this many bytes on are stored once.
LEAST_SHARED = 1_000
#: Payloads with the most copies are joined by broadcast, this many at most; each other one has under 1 / HOT_PAYLOADS of all rows.
HOT_PAYLOADS = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_PAGE_ID = "urn:page:"
# an empty member is valid between members, so it can stand where a text file has its line ends
_SEPARATOR = gzip.compress(b"", mtime=0).decode("latin-1")
_RECORD = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_bytes bigint, payload_digest string, payload binary")


def record_member(record_id: str, url: str | None, payload: bytes, digest: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of the record ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    header = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, original``: the page that keeps an equal payload, null for pages that keep their own.

    It is the one with the largest id.  Pages without an id, and payloads under
    ``LEAST_SHARED`` bytes, always keep their own."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    shares = F.col("page_id").isNotNull() & (F.length("payload") >= LEAST_SHARED)
    keyed = keyed.withColumn("key", F.when(shares, F.unhex(F.sha2("payload", 256))))
    groups = staged(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n")).where("n > 1"), "payload-copies")
    hot = groups.orderBy(F.desc("n"), "key").limit(HOT_PAYLOADS).select("key", F.col("largest").alias("hot"))
    joined = keyed.join(F.broadcast(hot), "key", "left")
    # rows that are settled get a key of their own, so that they spread over all tasks
    settled = F.col("key").isNull() | F.col("hot").isNotNull()
    spread = F.concat(F.lit(b"-"), F.coalesce(F.col("page_id"), F.monotonically_increasing_id()).cast("string").cast("binary"))
    joined = joined.withColumn("key", F.when(settled, spread).otherwise(F.col("key"))).join(groups.drop("n"), "key", "left")
    original = F.coalesce("hot", "largest")
    return joined.select("page_id", "url", "payload", F.when(original != F.col("page_id"), original).alias("original"))


def write_archives(pages: DataFrame, path: str, date: dt.datetime) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) into new archive files at ``path``.

    Null html is an empty payload.  Files end in ``.txt``: Spark doesn't split
    those named ``.gz``.  ``date`` is the records' capture time."""
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["record"], batch["url"], batch["payload"], batch["digest"], batch["refers_to"])
            yield pd.DataFrame({"member": [record_member(*row, stamp) for row in rows]})

    name = lambda c: F.concat(F.lit(_PAGE_ID), c.cast("string"))
    records = with_originals(pages).select(
        F.coalesce(name(F.col("page_id")), F.lit(_PAGE_ID + "none")).alias("record"), "url", "payload",
        F.unhex(F.sha1("payload")).alias("digest"), name(F.col("original")).alias("refers_to"))
    (records.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", _SEPARATOR).option("encoding", "ISO-8859-1").text(path))


class GzipMember:
    """A gzip member, unpacked as its bytes arrive.  ``add`` tells whether it is complete and fails where it is none."""
    MARK = b"\x1f\x8b\x08"

    def __init__(self) -> None:
        self.raw: list[bytes] = []
        self._stream, self._unpacked = zlib.decompressobj(31), bytearray()

    def add(self, data: bytes) -> bool:
        self.raw.append(data)
        try:
            self._unpacked += self._stream.decompress(data)
        except zlib.error as error:
            raise ValueError("no gzip member") from error
        if not b"WARC/".startswith(self._unpacked[:5]):
            raise ValueError("no WARC record")
        return self._stream.eof

    def record(self) -> bytes:
        return bytes(self._unpacked)


class PlainRecord:
    """An uncompressed record, complete at the length that its header gives."""
    MARK = b"WARC/1."
    LONGEST_HEADER = 1 << 20

    def __init__(self) -> None:
        self.raw: list[bytes] = []
        self._size, self._end = 0, None

    def add(self, data: bytes) -> bool:
        self.raw.append(data)
        self._size += len(data)
        if self._end is None:
            head, found, _ = b"".join(self.raw).partition(b"\r\n\r\n")
            length = _fields(head)[1].get("content-length", "")
            if not head.startswith(self.MARK) or (found and not length.isdecimal()) or len(head) > self.LONGEST_HEADER:
                raise ValueError("no WARC record")
            if found:
                self._end = len(head) + 4 + int(length)
        return self._end is not None and self._size >= self._end

    def record(self) -> bytes:
        return b"".join(self.raw)[:self._end]


def complete_records(candidates: Iterable[bytes], framing: Callable) -> Iterator[tuple[bool, bytes]]:
    """``(True, record)`` for records complete within ``candidates``, and ``(False, bytes)`` for all that is left over."""
    waiting: deque[bytes] = deque()
    current = framing()
    for candidate in candidates:
        waiting.append(candidate)
        while waiting:
            try:
                complete = current.add(waiting.popleft())
            except ValueError:
                # only the first candidate is refuted; those it took may begin records
                yield False, current.raw[0]
                waiting.extendleft(reversed(current.raw[1:]))
                current = framing()
                continue
            if complete:
                if record := current.record():
                    yield True, record
                current = framing()
    yield from ((False, raw) for raw in current.raw)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    """First line and named fields (names in lower case) of a WARC or HTTP header."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed_record(record: bytes) -> tuple:
    """The columns of ``read_archives`` for one unpacked record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)[1]
    length = fields.get("content-length", "")
    payload = rest[:int(length)] if length.isdecimal() else rest
    kind, digest, size = fields.get("warc-type"), None, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        declared = _fields(http)[1].get("content-length", "")
        size = int(declared) if declared.isdecimal() else None
    if kind == "revisit":
        payload, (algorithm, _, text) = None, fields.get("warc-payload-digest", "").partition(":")
        if algorithm.lower() == "sha1" and len(text) == 32:
            digest = base64.b32decode(text.upper()).hex()
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return (bare("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"),
            bare("warc-refers-to"), size, digest, payload)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")], dtype=object)


def read_archives(spark: SparkSession, path: str, framing: Callable = GzipMember) -> DataFrame:
    """One row per record of the archives at ``path``:
    ``record_id, record_type, target_uri, date, refers_to, payload_bytes, payload_digest, payload``.

    The digest is the payload's SHA-1 in lower-case hex; for a revisit, which has
    no payload, digest and size are those of the full payload that its headers
    state.  Data that is no complete record gives a row of type ``damaged`` with
    the bytes as its payload.  Uncompressed archives need ``framing=PlainRecord``,
    as do files named ``.gz``: Spark unpacks those by itself, one task a file."""
    mark = framing.MARK
    found = (spark.read.option("lineSep", mark.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("value")))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, Iterator[bytes]]]:
        rows = (row for batch in batches for row in zip(batch["file"], batch["block"], batch["value"]))
        for (file, block), group in groupby(rows, key=lambda row: row[:2]):
            candidates = (mark + value for _, _, value in group)
            if block == 0:  # what stands before a file's first mark has none itself
                before = next(candidates)[len(mark):]
                candidates = (c for part in ([before] if before else [], candidates) for c in part)
            yield file, block, candidates

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, candidates in ranges(batches):
            rows, size = [], 0
            for complete, data in complete_records(candidates, framing):
                if complete:
                    rows.append(parsed_record(data))
                    size += len(data)
                if size > 16_000_000:
                    yield _frame(rows)
                    rows, size = [], 0
            yield _frame(rows)

    def left_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, block, candidates in ranges(batches):
            parts = [data for complete, data in complete_records(candidates, framing) if not complete]
            yield pd.DataFrame({"file": file, "block": block, "at": range(len(parts)), "part": parts})

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values(["block", "at"])["part"]
        return _frame([parsed_record(data) if complete else (None, "damaged", None, None, None, len(data), None, data)
                       for complete, data in complete_records(parts, framing)])

    split = found.mapInPandas(left_over, "file string, block bigint, at int, part binary")
    return found.mapInPandas(whole, _RECORD).union(split.groupBy("file").applyInPandas(joined, _RECORD))


def page_of(record: Column) -> Column:
    """The page id in a record id of :func:`write_archives`; null for pages without one."""
    return F.regexp_extract(record, f"^{_PAGE_ID}(-?[0-9]+)$", 1).try_cast("bigint")


def archive_listing(pages: DataFrame, path: str, date: dt.datetime) -> DataFrame:
    """Write ``pages`` to archives at ``path``, read those back and list them:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page.

    Null html counts as empty; repeated rows and null ids have rows of their own."""
    write_archives(pages, path, date)
    return read_archives(pages.sparkSession, path).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))


def archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``pages`` archived in the shared folder and listed from there."""
    path = f"{shared_dir(spark)}/panelspark/llm/archives-{uuid.uuid4().hex}"
    return archive_listing(read_table(spark, tables_dir, "pages"), path, dt.datetime.now(dt.timezone.utc))
