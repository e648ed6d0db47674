"""Web archives whose every record can be read on its own.

Some crawlers compress a whole WARC file as one gzip stream, so that reading one
record means inflating all before it. :func:`normalise` inflates such a file once,
from front to back, writes each record as a gzip member of its own, and lists the
members in an index file beside it. Records whose payload another record has are
written as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, functions as F

from .shared_files import opened, written
from .tables import stage

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record."""
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> bytes:
    """The record of a fetched page. Control characters and spaces of the address
    are percent-encoded, since a header is one line."""
    address = "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or "")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    return record({
        "WARC-Type": "response", "WARC-Record-ID": _ID.format("" if page_id is None else page_id), "WARC-Date": date,
        "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response"}, block)


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip()] = value.strip()
        yield headers, stream.read(int(headers.pop("Content-Length", 0)))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 << 20, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives of about ``archive_bytes``
    of records, each archive one gzip stream. Returns a row for each record:
    ``archive``, ``number`` in it, ``page_id`` and ``digest``. Null markup is an
    empty payload."""

    def write(batches):
        task, part = TaskContext.get().partitionId(), 0
        rows = ((r["page_id"], r["url"], (r["html"] or "").encode()) for b in batches for r in b.to_pylist())
        row = next(rows, None)
        while row is not None:
            path, size, ids, digests = f"{folder}/{task:06d}-{part:04d}.warc.gz", 0, [], []
            with written(path) as out, gzip.GzipFile(filename="", mode="wb", fileobj=out, compresslevel=6, mtime=0) as packed:
                while row is not None and size < archive_bytes:
                    size += packed.write(response(*row, date))
                    ids.append(row[0])
                    digests.append(payload_digest(row[2]))
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(ids)), pa.array(range(len(ids)), pa.int64()), pa.array(ids, pa.int64()), pa.array(digests, pa.string())],
                ["archive", "number", "page_id", "digest"])
            part += 1

    return stage(pages.select("page_id", "url", "html").mapInArrow(write, "archive string, number long, page_id long, digest string"), "warc-records")


def originals(written_records: DataFrame) -> DataFrame:
    """The record that holds each payload for all: of those with the largest
    ``page_id``, the last one. Adds ``original``, null for that record itself."""
    last = F.struct("page_id", "archive", "number")
    held = stage(written_records.groupBy("digest").agg(F.max(last).alias("held"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-payloads")
    return (written_records.join(held, "digest", "left")
            .withColumn("revisits", F.coalesce(F.col("held") != last, F.lit(False)))
            .select("archive", "number", "revisits", F.col("held.page_id").alias("original")))


def _by_archive(rows: DataFrame) -> GroupedData:
    """Rows grouped by archive, and dealt over enough tasks: Spark would merge these
    short rows into one task, though an archive's file takes long to go through."""
    archives = rows.select("archive").distinct().count()
    return rows.repartition(max(1, 2 * archives), "archive").groupBy("archive")


def normalise(known: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives record by record. ``known`` has a row for each record:
    ``archive``, ``number``, ``revisits`` and ``original``, the page whose record holds
    the payload. Returns the index, which also lies beside each new archive, a line
    for each record: ``archive``, ``offset`` and ``length`` of the member."""

    def rewrite(table: pa.Table) -> pa.Table:
        source = table["archive"][0].as_py()
        path = f"{folder}/{source.rpartition('/')[2]}"
        revisits = {n: o for n, r, o in zip(*(table[c].to_pylist() for c in ("number", "revisits", "original"))) if r}
        offsets, lengths, lines = [], [], []
        with opened(source) as packed, BufferedReader(gzip.GzipFile(fileobj=packed)) as stream, written(path) as out:
            at = 0
            for number, (headers, block) in enumerate(records(stream)):
                if number in revisits:
                    headers |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": _ID.format("" if revisits[number] is None else revisits[number])}
                    block = block[:block.index(b"\r\n\r\n") + 4]
                member = zlib.compressobj(6, wbits=31)
                size = out.write(member.compress(record(headers, block)) + member.flush())
                offsets.append(at)
                lengths.append(size)
                lines.append(json.dumps({"id": headers["WARC-Record-ID"], "url": headers["WARC-Target-URI"], "offset": at, "length": size}))
                at += size
        with written(f"{path}.index.jsonl") as index:
            index.write("".join(f"{x}\n" for x in lines).encode())
        return pa.table({"archive": [path] * len(offsets), "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})

    return stage(_by_archive(known).applyInArrow(rewrite, "archive string, offset long, length long"), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Each indexed record, read by its offset: ``page_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``. A revisit tells the size of
    the payload that it leaves out. A stored payload that doesn't match its digest
    fails the read."""

    def page(urn: str) -> int | None:
        number = urn.rpartition(":")[2].rstrip(">")
        return int(number) if number else None

    def read(table: pa.Table) -> pa.Table:
        rows = []
        with opened(table["archive"][0].as_py()) as file:
            for offset, length in sorted(zip(table["offset"].to_pylist(), table["length"].to_pylist())):
                file.seek(offset)
                head, _, block = zlib.decompress(file.read(length), wbits=31).partition(b"\r\n\r\n")
                headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                http, _, rest = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b":")[2])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To")
                if kind == "response" and payload_digest(rest[:size]) != digest:
                    raise ValueError(f"damaged record at {offset} of {file}")
                rows.append((page(headers["WARC-Record-ID"]), size, digest, kind, page(refers) if refers else None))
        columns = list(zip(*rows))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return _by_archive(index).applyInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
