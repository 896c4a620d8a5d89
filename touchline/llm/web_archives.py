"""Web pages in WARC files packaged as ZIP archives, written and read by Spark tasks.

A package stores, uncompressed, a file of WARC records that are each gzipped on their own,
and an index with the place of every record. Reading needs no extraction: a task finds both
members through the ZIP directory, reads the index, and cuts the record file into ranges of
a few MB, which other tasks then read by offset. A record file that no such index lists is
scanned for its records instead. Folders can be in any file system that
pyarrow reaches; packages are written anew under names of their own, and only those that a
finished task reports are read, so a task that is repeated leaves no double records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.texts import as_bytes, chunks, offsets
from touchline.llm.zip_directory import data_start, members
from touchline.session import fresh_store, staged
from touchline.sources.tables import read_table

PACKAGE_BYTES = 256_000_000
RANGE_BYTES = 4_000_000
RANGES_PER_TASK = 4
SCAN_BYTES = 64_000
# Records about a crawl or a request; indexes leave them out too.
NO_PAGE = (b"warcinfo", b"request", b"metadata")
RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
DATE = "1970-01-01T00:00:00Z"

READ = ("record_type string, record_id string, refers_to string, uri string, "
        "payload_bytes bigint, payload_digest string, payload binary")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool,
                date: str) -> bytes:
    """One gzipped record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{PAGE}{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    return gzip.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n",
                         6, mtime=0)


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, response): the largest page_id of each payload that several pages have."""
    named = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    return staged(named.where(F.col("n") > 1).drop("n"), "repeated_payloads")


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0,
                   date: str = DATE) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) to packages in ``folder``; returns their paths.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the largest
    page_id becomes a response record and the others revisit records that refer to it;
    shorter pages are all responses. A null html is an empty payload, a null url an empty
    address, and a null page_id comes before all others. Rows that repeat the largest
    page_id are responses too. Other columns are not read; no rows make no package.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        package = None
        for part, payloads in chunks(batches, "html"):
            for row, payload in zip(part.drop_columns("html").to_pylist(), payloads, strict=True):
                if package is None:
                    package = _Package(system, f"{base}/pages-{uuid.uuid4().hex}.wacz")
                record = warc_record(row["page_id"], row["url"], payload, row["response"],
                                     row["revisit"], date)
                package.add(record, row["url"])
                if package.written >= PACKAGE_BYTES:
                    yield package.close(folder)
                    package = None
        if package is not None:
            yield package.close(folder)

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        as_bytes("html").alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    marked = rows.join(first_copies(rows, least_bytes), "digest", "left").select(
        "page_id", "url", "html", "response",
        (F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response")))
        .alias("revisit"))
    return staged(marked.mapInArrow(write, "path string, records bigint"), "packages")


class _Package:
    """One ZIP package under construction."""

    def __init__(self, system: fs.FileSystem, path: str) -> None:
        self.path, self.written, self.index = path, 0, []
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)

    def add(self, record: bytes, url: str | None) -> None:
        place = {"url": url, "offset": str(self.written), "length": str(len(record)),
                 "filename": RECORDS.rpartition("/")[2]}
        self.index.append(json.dumps(place))
        self.records.write(record)
        self.written += len(record)

    def close(self, folder: str) -> pa.RecordBatch:
        self.records.close()
        self.zip.writestr(INDEX, "".join(f"- 0 {line}\n" for line in self.index))
        self.zip.writestr("datapackage.json", json.dumps(
            {"profile": "data-package", "wacz_version": "1.1.1",
             "resources": [{"path": RECORDS}, {"path": INDEX}]}))
        self.zip.close()
        self.stream.close()
        path = f"{folder.rstrip('/')}/{self.path.rpartition('/')[2]}"
        return pa.RecordBatch.from_pydict({"path": [path], "records": [len(self.index)]})


def scanned_records(file, start: int, size: int) -> Iterator[tuple[int, int]]:
    """(offset, length) of every gzipped page record in a record file without an index."""
    data, at, read, end = b"", start, start, start + size
    while at < end:
        record, head = zlib.decompressobj(31), b""
        while not record.eof:
            if not data:
                data = file.read_at(min(SCAN_BYTES, end - read), read)
                read += len(data)
                if not data:
                    raise ValueError("its last record is cut short")
            plain = record.decompress(data)
            if b"\r\n\r\n" not in head:
                head += plain
            data = record.unused_data
        kind = re.search(rb"(?i)\r\nWARC-Type: *(\w+)", head.partition(b"\r\n\r\n")[0])
        if not kind:
            raise ValueError("it holds something other than WARC records")
        if kind[1] not in NO_PAGE:
            yield at, read - len(data) - at
        at = read - len(data)


def record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges (path, start, lengths of the records) of a few MB each."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                found = {m.name: m for m in members(file)}
                start = {n: data_start(file, m) for n, m in found.items()
                         if m.method == 0 and n.startswith(("archive/", "indexes/"))}
                files = {n for n in found if n.startswith("archive/") and not n.endswith("/")}
                if not files or not files <= start.keys():
                    raise ValueError(f"{path} has no record file, or one that isn't stored plainly")
                spans, listed = [], set()
                for index in (n for n in start if n.endswith(".cdxj")):
                    for line in file.read_at(found[index].size, start[index]).splitlines():
                        place = json.loads(line[line.index(b"{"):])
                        member = f"archive/{place['filename']}"
                        spans.append((start[member] + int(place["offset"]), int(place["length"])))
                        listed.add(member)
                for member in files - listed:
                    try:
                        spans += scanned_records(file, start[member], found[member].size)
                    except (ValueError, zlib.error) as error:
                        raise ValueError(f"can't read {member} in {path}: {error}") from error
            starts, lengths, end = [], [], -1
            for at, length in sorted(spans):
                if at != end or at + length - starts[-1] > RANGE_BYTES:
                    starts.append(at)
                    lengths.append([])
                lengths[-1].append(length)
                end = at + length
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path] * len(starts), pa.string()),
                "start": pa.array(starts, pa.int64()),
                "lengths": pa.array(lengths, pa.list_(pa.int64()))})


def parse_record(record: bytes, payloads: bool) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if revisit:
        sizes = [x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(sizes[0].split(b":")[1])
    else:
        size = len(payload)
        if digest_of(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its digest differs")
    return {"record_type": fields["WARC-Type"], "record_id": fields["WARC-Record-ID"].strip("<>"),
            "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
            "uri": fields["WARC-Target-URI"], "payload_bytes": size, "payload_digest": digest,
            "payload": payload if payloads and not revisit else None}


def read_packages(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All page records of the ZIP packages in column ``path``, one row each.

    Record files that no plain CDXJ index lists are scanned. A package without a record file,
    or with a compressed one, stops the job.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits,
    whose own ``payload`` is null. It is null for all records without ``payloads``. A
    damaged package or record stops the job with a message that names it.
    """
    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()),
                        ("refers_to", pa.string()), ("uri", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(span["path"])
                with system.open_input_file(name) as file:
                    data = file.read_at(sum(span["lengths"]), span["start"])
                ends = offsets(span["lengths"])
                yield pa.RecordBatch.from_pylist(
                    [parse_record(gzip.decompress(data[a:b]), payloads)
                     for a, b in zip(ends, ends[1:])], schema)

    ranges = staged(packages.select("path").repartition("path").mapInArrow(
        record_ranges, "path string, start bigint, lengths array<bigint>"), "record_ranges")
    # an exact number of tasks: Spark would merge them by the few bytes that the ranges take
    tasks = max(1, ranges.count() // RANGES_PER_TASK)
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawled pages written to packages, and what their records say when read back."""
    packages = write_packages(read_table(spark, tables_dir, "pages"),
                              fresh_store(spark, "web_archives"))
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE) + 1}) as bigint)")
    return read_packages(packages, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
