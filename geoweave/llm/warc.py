"""WARC archives: writing crawled pages, one gzip member for each record, with an offset index."""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.frames import BatchWriter, by_batch, lookup, rows_of, stored, text_bytes
from geoweave.session import new_output_dir

CHUNK = 1 << 20
#: Compression of the final archives: the fastest level, about a twentieth larger than level 4.
LEVEL = 1
RECORDS = pa.schema([("file", pa.string()), ("number", pa.int64()), ("page_id", pa.int64()), ("digest", pa.binary()),
                     ("size", pa.int64())])
ARCHIVES = pa.schema([("file", pa.string()), ("index", pa.string()), ("records", pa.int64())])
READ = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
NO_PAGE = b"null"


def record(kind: str, page: bytes, url: bytes, date: bytes, payload: bytes, digest: str, refers: int | None = None,
           size: int | None = None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of the response and leaves out its body."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % (
        len(payload) if size is None else size)
    head = [b"WARC/1.1", b"WARC-Type: " + kind.encode(), b"WARC-Record-ID: <urn:page:%s>" % page,
            b"WARC-Date: " + date, b"WARC-Target-URI: " + url, b"WARC-Payload-Digest: sha256:" + digest.encode(),
            b"Content-Type: application/http; msgtype=response"]
    if refers is not None:
        head += [b"WARC-Refers-To: <urn:page:%d>" % refers,
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(b"Content-Length: %d" % (len(http) + len(payload)))
    return b"\r\n".join(head) + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_crawl(batches: Iterable[pa.RecordBatch], folder: str, date: bytes) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages as responses to one archive that is a single gzip stream; a row for each record."""
    store, root = fs.FileSystem.from_uri(folder)
    name, out, stream, number = f"{root}/{uuid4().hex}.warc.gz", BatchWriter(RECORDS), None, 0
    for page, url, payload in rows_of(batches):
        if stream is None:
            store.create_dir(root, recursive=True)
            stream, squeeze = store.open_output_stream(name, compression=None), zlib.compressobj(1, zlib.DEFLATED, 31)
        digest = hashlib.sha256(payload)
        key = NO_PAGE if page is None else b"%d" % page
        stream.write(squeeze.compress(record("response", key, one_line(url), date, payload, digest.hexdigest())))
        yield from out.add((name, number, page, digest.digest(), len(payload)))
        number += 1
    if stream is not None:
        stream.write(squeeze.flush())
        stream.close()
    yield from out.flush()


def one_line(url: str | None) -> bytes:
    return " ".join((url or "").split()).encode()


class Inflater:
    """Reads the records of a gzip file of one or many members, inflating it once from start to end."""

    def __init__(self, stream) -> None:
        self.stream, self.held = stream, b""
        self.inflate = zlib.decompressobj(31)
        self.rest = b""

    def more(self) -> bytes:
        while True:
            if self.inflate.eof:
                self.rest = self.inflate.unused_data
                self.inflate = zlib.decompressobj(31)
            data = self.rest or self.stream.read(CHUNK)
            self.rest = b""
            if not data:
                return b""
            if out := self.inflate.decompress(data):
                return out

    def until(self, mark: bytes) -> bytes:
        held, at = bytearray(self.held), -1
        while (at := held.find(mark)) < 0:
            if not (data := self.more()):
                if held:
                    raise ValueError("the archive ends within a record")
                return b""
            held += data
        self.held = bytes(held[at + len(mark):])
        return bytes(held[:at])

    def take(self, size: int) -> bytes:
        parts, there = [self.held], len(self.held)
        while there < size:
            if not (data := self.more()):
                raise ValueError("the archive ends within a record")
            parts.append(data)
            there += len(data)
        held = b"".join(parts)
        self.held = held[size:]
        return held[:size]

    def records(self) -> Iterator[tuple[dict[bytes, bytes], int, bytes]]:
        """(header fields, content length of the HTTP response, payload) of each record."""
        while head := self.until(b"\r\n\r\n"):
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            block = self.take(int(fields[b"Content-Length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
            self.take(4)
            yield fields, size, payload


def normalise(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Rewrite whole-file streams: each record becomes a gzip member, and its offset goes to a sidecar index.

    ``repeats`` lists the records whose payload another page holds already; they become revisits."""
    store, root = fs.FileSystem.from_uri(folder)
    out = BatchWriter(ARCHIVES)
    for file, repeats in rows_of(batches):
        first = {r["number"]: r["refers_to"] for r in repeats or ()}
        name, offset, number = f"{root}/{uuid4().hex}.warc.gz", 0, 0
        store.create_dir(root, recursive=True)
        with (store.open_input_stream(file, compression=None) as source,
              store.open_output_stream(name, compression=None) as target,
              store.open_output_stream(f"{name}.index", compression=None) as index):
            for fields, size, payload in Inflater(source).records():
                page, url = fields[b"WARC-Record-ID"][10:-1], fields[b"WARC-Target-URI"]
                digest = fields[b"WARC-Payload-Digest"][7:].decode()
                again = number in first
                data = record("revisit" if again else "response", page, url, fields[b"WARC-Date"], b"" if again else payload, digest,
                              first.get(number), size)
                squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                member = squeeze.compress(data) + squeeze.flush()
                target.write(member)
                index.write(b"%s %d %d\n" % (page, offset, len(member)))
                offset += len(member)
                number += 1
        yield from out.add((name, f"{name}.index", number))
    yield from out.flush()


def read_members(batches: Iterable[pa.RecordBatch], folder: str, keep_payload: bool) -> Iterator[pa.RecordBatch]:
    """Read archives member by member, at the offsets that their index gives."""
    store, out = fs.FileSystem.from_uri(folder)[0], BatchWriter(READ)
    for file, index in rows_of(batches):
        with store.open_input_stream(index, compression=None) as entries, store.open_input_file(file) as archive:
            for entry in io.BufferedReader(entries):
                page, offset, length = entry.split()
                archive.seek(int(offset))
                fields, size, payload = next(Inflater(io.BytesIO(archive.read(int(length)))).records())
                digest = fields[b"WARC-Payload-Digest"][7:].decode()
                kind, refers = fields[b"WARC-Type"].decode(), fields.get(b"WARC-Refers-To")
                if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"page {page.decode()} in {file} doesn't match its digest")
                yield from out.add((None if page == NO_PAGE else int(page), size, digest, kind,
                                    refers and int(refers[10:-1]), fields[b"WARC-Target-URI"].decode(),
                                    payload if keep_payload else None), len(payload))
    yield from out.flush()


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 100, date: str | None = None) -> tuple[DataFrame, str]:
    """Write each page as a WARC record and return the archives (file, index, records) and their folder.

    The pages are first written as a crawler does, one gzip stream for each partition.  Each stream is then inflated
    once and rewritten record by record.  Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others are revisits that refer to it; smaller payloads are always responses.
    Every record is dated ``date``, such as 2024-05-31T12:00:00Z, by default the time when the job starts.

    A null page is an empty payload.  A page with a null id is a response, unless a page with an id has its payload.
    Rows that repeat an id refer to that id, and one of them stays a response.  No pages give no archives."""
    folder = new_output_dir(pages.sparkSession, "archives")
    when = (date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).encode()
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        text_bytes(html_col).alias("payload"))
    written = stored(by_batch(rows, lambda b: write_crawl(b, folder, when),
                              "file string, number long, page_id long, digest binary, size long"), "records")
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "file", "number")
    first = written.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = stored(first.filter("n > 1").select("digest", "first"), "first-pages")
    again = lookup(stored(written.filter(F.col("size") >= least_bytes), "large-records"), first, "digest")
    again = again.filter("first.page_id IS NOT NULL AND (file <> first.file OR number <> first.number)")
    again = again.groupBy("file").agg(F.collect_list(F.struct("number", F.col("first.page_id").alias("refers_to"))).alias("repeats"))
    files = written.select("file").distinct().join(again, "file", "left")
    count = max(1, written.select("file").distinct().count())
    archives = by_batch(files.repartitionByRange(count, "file"), lambda b: normalise(b, folder), "file string, index string, records long")
    return stored(archives, "archive-list"), folder


def read_archives(archives: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload."""
    count = max(1, archives.count())
    return by_batch(
        archives.select("file", "index").repartitionByRange(count, "file"), lambda b: read_members(b, folder, keep_payload),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")
