"""Pages written to packages and read back; ZIP directories against Python's own writer."""

import gzip
import hashlib
import io
import os
import zipfile
from base64 import b32encode

import pyarrow as pa
import pytest

from touchline.llm import web_archives as W
from touchline.llm.zip_directory import data_start, members

SCHEMA = "page_id bigint, url string, html string, digest int, revisit int"
# Made-up pages, some with line ends and WARC headers in their text.
HTML = ["<p>a</p>", "", None, "é" * 10, "\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000, "\x00\x1f\x8b"]


@pytest.mark.parametrize("least,package,span", [(0, 10**9, 10**6), (12, 400, 300)])
def test_round_trip(spark, scratch, monkeypatch, least, package, span):
    rows = [(i, f"https://example.org/ü x\n{i}?a=%20b", HTML[i % 7], 1, 2) for i in range(40)]
    rows += [(50, None, "only one", 1, 2), (None, "u", "<p>a</p>", 1, 2), (None, "u", "no ids", 1, 2)]
    ranges = W.record_ranges

    def small_ranges(batches):
        W.RANGE_BYTES = span
        yield from ranges(batches)

    monkeypatch.setattr(W, "PACKAGE_BYTES", package)
    monkeypatch.setattr(W, "record_ranges", small_ranges)
    packages = W.write_packages(spark.createDataFrame(rows, SCHEMA), os.path.join(scratch, "w"), least)
    got = W.read_packages(packages).collect()
    want = []
    for page_id, _, html, *_ in rows:
        data = (html or "").encode()
        same = [r[0] for r in rows if (r[2] or "").encode() == data and r[0] is not None]
        first = max(same, default=None)
        revisit = len(data) >= least and first != page_id
        want.append((f"urn:page:{page_id}", "revisit" if revisit else "response",
                     f"urn:page:{first}" if revisit else None, len(data),
                     b32encode(hashlib.sha1(data).digest()).decode(), None if revisit else data))
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                    None if r.payload is None else bytes(r.payload)) for r in got), key=repr) \
        == sorted(want, key=repr)


def test_no_pages(spark, scratch):
    packages = W.write_packages(spark.createDataFrame([], SCHEMA), os.path.join(scratch, "w"))
    assert W.read_packages(packages).collect() == []


@pytest.mark.parametrize("index,method", [
    ("indexes/index.cdxj", zipfile.ZIP_DEFLATED), ("indexes/index.cdx.gz", zipfile.ZIP_STORED),
    ("indexes/index.cdx", zipfile.ZIP_STORED), (None, None)])
def test_packages_with_other_indexes(spark, scratch, index, method):
    """Made-up packages: the records are read whatever form the index has."""
    info = gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
    pages = [b"<p>a</p>", b"", os.urandom(200_000), b"\r\n\r\nWARC-Type: request"]
    path = os.path.join(scratch, "made.wacz")
    with zipfile.ZipFile(path, "w") as made:
        made.writestr(W.RECORDS, info + b"".join(
            W.warc_record(i, "u", page, None, False, W.DATE) for i, page in enumerate(pages)))
        if index:
            made.writestr(index, b"not read", method)
    got = W.read_packages(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted((r.record_id, bytes(r.payload)) for r in got) == [
        (f"urn:page:{i}", page) for i, page in enumerate(pages)]


def test_package_without_plain_records(tmp_path):
    path = str(tmp_path / "made.wacz")
    for name, method in ((W.RECORDS, zipfile.ZIP_DEFLATED), ("datapackage.json", zipfile.ZIP_STORED)):
        with zipfile.ZipFile(path, "w") as made:
            made.writestr(name, b"x" * 100, method)
        with pytest.raises(ValueError, match="made.wacz has no record file"):
            list(W.record_ranges([pa.RecordBatch.from_pydict({"path": [path]})]))


class Bytes(io.BytesIO):
    def size(self):
        return len(self.getvalue())

    def read_at(self, n, offset):
        return self.getvalue()[offset:offset + n]


@pytest.mark.parametrize("count,wide", [(3, False), (3, True), (70_000, False)])
def test_directories(count, wide):
    """Also with ZIP64 fields, and with more members than the plain end record can count."""
    file = Bytes()
    with zipfile.ZipFile(file, "w") as made:
        made.comment = b"PK a comment"
        for i in range(count):
            with made.open(f"é{i}", "w", force_zip64=wide) as member:
                member.write(b"%d" % i)
    found = members(file)
    assert [m.name for m in found] == [f"é{i}" for i in range(count)]
    for i in (0, count - 1):
        assert file.read_at(found[i].size, data_start(file, found[i])) == b"%d" % i
    with pytest.raises(ValueError):
        members(Bytes(b"not an archive"))
