"""Web pages as WARC archives in which every record is a gzip member of its own.

Pages are first written as one gzip stream for each archive, the form in which
many crawls arrive.  The normaliser inflates such a stream once, from front to
end, writes each record as its own member and notes where it begins, so that
one record can be read without the ones before it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.groups import kept

#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes that are read, inflated or written at a time.
CHUNK = 1 << 20
#: Records that a task reads back from one stretch of an archive.
STRETCH = 4096
_RECORDS = ("page_id long, url string, record_type string, refers_to long, "
            "payload binary, payload_bytes long, payload_digest string")
_INDEX = "archive string, begin long, size long"


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """For each page whose payload a page with a larger page_id repeats: page_id, sha1, size and refers_to.

    refers_to is the largest such id.  Payloads under ``min_bytes`` are left out.  A null page counts as empty.
    """
    facts = pages.select(F.col("page_id").cast("long"), *_payload()).where(F.col("size") >= min_bytes)
    newest = facts.groupBy("sha1", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (facts.join(newest.where("n > 1").drop("n"), ["sha1", "size"]).where("page_id <> refers_to")
            .select("page_id", "sha1", "size", "refers_to").distinct())


def _payload() -> list[Column]:
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return [F.sha1(html.cast("binary")).alias("sha1"), F.octet_length(html).alias("size")]


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Writes a record for each page and returns the index (archive, begin, size) of the normalised archives.

    Reads page_id, url and html.  The folder has to be one that all executors
    share.  Each attempt of a task writes files of its own name and only those
    of the attempt that counted are listed, so a lost executor leaves no record
    twice.  Beside each archive lies its index as text, one line for a record.
    Pages with one id and payload are all written as responses if no larger id
    repeats the payload.  An empty table gives an empty index.
    """
    seen = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), *_payload())
    # An id may stand at pages that differ, so a revisit is known by its payload too.
    rows = rows.join(revisits(pages, min_bytes), ["page_id", "sha1", "size"], "left").select(
        "page_id", "url", "html", "refers_to")
    streams = kept(rows.mapInArrow(_write(folder, seen), "archive string"))
    index = kept(streams.repartition(max(1, streams.count()), "archive").mapInArrow(_normalise(folder), _INDEX))
    for (archive,) in streams.toLocalIterator():  # the streams written above; the members now hold their records
        store, path = _store(archive)
        store.delete_file(path)
    return index


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index lists, each read from its own place.

    Returns page_id, url, record_type (response or revisit), refers_to, payload
    (null for revisits), payload_bytes and payload_digest (base32 SHA-1), the
    last two of the full payload for revisits too.
    """
    stretch = F.floor(F.col("begin") / (STRETCH << 12))
    return (index.repartition("archive", stretch).sortWithinPartitions("archive", "begin")
            .mapInArrow(_read, _RECORDS))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _header(kind: str, fields: dict[str, object]) -> bytes:
    lines = [kind, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, seen: str) -> bytes:
    """One WARC record; a revisit keeps the response's HTTP header and leaves out the payload."""
    payload = (html or "").encode()
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    head = _header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": seen,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + (0 if revisit else len(payload)),
    })
    return head + block + (b"" if revisit else payload) + b"\r\n\r\n"


def _write(folder: str, seen: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(folder)
        store.create_dir(top)
        task = TaskContext.get()
        names, out, packer, size = [], None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{folder}/{task.partitionId()}-{len(names)}-{task.taskAttemptId()}.stream.gz")
                    out = store.open_output_stream(_store(names[-1])[1], compression=None)
                    packer, size = zlib.compressobj(1, wbits=31), 0
                data = record(row["page_id"], row["url"], row["html"], row["refers_to"], seen)
                out.write(packer.compress(data))
                size += len(data)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])
    return run


class _Inflated:
    """The plain bytes of a gzip file of one or more members, read once from front to end."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.inflater, self.rest, self.held = source, zlib.decompressobj(31), b"", bytearray()

    def fill(self) -> bool:
        """Adds more bytes to ``held``; false at the end."""
        while True:
            if self.inflater.eof:
                self.rest, self.inflater = self.inflater.unused_data, zlib.decompressobj(31)
            data = self.rest or self.source.read(CHUNK)
            if not data:
                return False
            plain = self.inflater.decompress(data, CHUNK)
            self.rest = self.inflater.unconsumed_tail
            if plain:
                self.held += plain
                return True

    def take(self, size: int) -> bytes:
        """The next bytes, at most ``size`` and at least one."""
        if not self.held and not self.fill():
            raise ValueError("the archive ends inside a record")
        data = bytes(self.held[:size])
        del self.held[:size]
        return data

    def header(self) -> bytes | None:
        """The next record's header with the empty line after it; None at the end of the file."""
        at = 0
        while (end := self.held.find(b"\r\n\r\n", at)) < 0:
            at = max(0, len(self.held) - 3)
            if not self.fill():
                if self.held.strip():
                    raise ValueError("the archive ends inside a header")
                return None
        return self.take(end + 4)


def split_members(source: BinaryIO, out: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copies each record of a gzip stream to ``out`` as its own member; yields where it begins and its size.

    A record is copied in chunks, so memory doesn't depend on its length.
    """
    plain, begin = _Inflated(source), 0
    while (head := plain.header()) is not None:
        left = int(re.search(rb"(?i)\ncontent-length:\s*(\d+)", head)[1]) + 4
        packer = zlib.compressobj(6, wbits=31)
        size = out.write(packer.compress(head))
        while left:
            data = plain.take(min(left, CHUNK))
            left -= len(data)
            size += out.write(packer.compress(data))
        size += out.write(packer.flush())
        yield begin, size
        begin += size


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch.column("archive").to_pylist():
                store, path = _store(stream)
                attempt = TaskContext.get().taskAttemptId()
                name = stream.removesuffix(".stream.gz") + f"-{attempt}.warc.gz"
                to = _store(name)[1]
                with store.open_input_stream(path, compression=None) as source, \
                        store.open_output_stream(to, compression=None) as out:
                    places = list(split_members(source, out))
                with store.open_output_stream(to.removesuffix(".warc.gz") + ".idx") as index:
                    index.write("".join(f"{begin} {size}\n" for begin, size in places).encode())
                begins, sizes = zip(*places, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(places)), pa.array(begins, pa.int64()), pa.array(sizes, pa.int64())],
                    ["archive", "begin", "size"])
    return run


def parse(data: bytes) -> dict[str, object]:
    """The fields of one inflated record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(field["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", field.get(name, ""))) else None
    revisit = field["WARC-Type"] == "revisit"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    noted = field["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest != noted:
        raise ValueError(f"the payload of {field['WARC-Record-ID']} doesn't have the digest in its header")
    return {"page_id": number("WARC-Record-ID"), "url": field.get("WARC-Target-URI"),
            "record_type": field["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": noted}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    name, source, rows, size = None, None, [], 0
    for batch in batches:
        for archive, begin, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if archive != name:
                if source:
                    source.close()
                store, path = _store(archive)
                name, source = archive, store.open_input_file(path)
            rows.append(parse(zlib.decompress(source.read_at(length, begin), 31)))
            size += rows[-1]["payload_bytes"]
            if size >= CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
    if source:
        source.close()
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
