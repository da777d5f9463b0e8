"""ARC to WARC on archives made up for the tests."""

import glob
import gzip
import hashlib
import os
from collections import Counter

from domstat.llm import archives
from pyspark.sql import functions as F

HEAD = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"


def arc(folder, name, records):
    """Write an ARC file of version 1 from (url, date, content) triples."""
    os.makedirs(folder, exist_ok=True)
    about = b"1 0 made\nURL IP-address Archive-date Content-type Archive-length\n"
    data = b"filedesc://f.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(about), about)
    for url, date, content in records:
        data += f"{url} 1.2.3.4 {date} text/html {len(content)}\n".encode() + content + b"\n"
    with open(os.path.join(folder, name), "wb") as file:
        file.write(data)


def converted(spark, path, **options):
    archives.convert(spark, str(path / "arc"), str(path / "warc"), **options)
    found = archives.read_warc(spark, str(path / "warc")).collect()
    return [r for r in found if r.headers["WARC-Type"] != "warcinfo"]


def test_old_forms_are_read(spark, tmp_path):
    bare = HEAD.replace(b"\r\n", b"\n")
    arc(tmp_path / "arc", "a.arc", [("http://a/", "199701020304", bare + b"text\r\n\r\nmore"), ("http://b/", "19970102", b"HTTP/1.0 200"), ("dns:b", "19970102030405", b"")])
    rows = {r.headers["WARC-Target-URI"]: r for r in converted(spark, tmp_path)}
    first = rows["http://a/"]
    assert bytes(first.payload) == b"text\r\n\r\nmore" and first.http_headers == bare.decode()
    assert first.headers["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(b"text\r\n\r\nmore").hexdigest()
    assert [rows[u].headers["WARC-Date"] for u in ("http://a/", "http://b/", "dns:b")] == [
        "1997-01-02T03:04:00Z", "1997-01-02T00:00:00Z", "1997-01-02T03:04:05Z"]
    assert rows["http://b/"].headers["WARC-Type"] == rows["dns:b"].headers["WARC-Type"] == "resource"


def test_every_record_is_a_gzip_member(spark, tmp_path):
    long = os.urandom(1 << 20) * 17  # above 16 MB, where a member's last byte is not zero
    arc(tmp_path / "arc", "a.arc", [("http://a/", "20010101000000", HEAD + b"one"), ("http://b/", "20010101000000", HEAD + long)])
    rows = converted(spark, tmp_path)
    assert {bytes(r.payload) for r in rows} == {b"one", long}
    data = b"".join(open(p, "rb").read() for p in glob.glob(str(tmp_path / "warc" / "part-*")))
    starts = [i for i in range(len(data)) if data.startswith(b"\x1f\x8b\x08\x00\x00\x00\x00\x00", i)]
    members = [gzip.decompress(data[i:j]) for i, j in zip(starts, [*starts[1:], len(data)], strict=True)]
    assert [m[:8] for m in members if m] == [b"WARC/1.0"] * 3 and all(m.endswith(b"\r\n\r\n") for m in members if m)


def test_equal_captures_and_shared_payloads(spark, tmp_path, monkeypatch):
    same = [("http://a/", "20010101000000", HEAD + b"x" * 1000)] * 3
    arc(tmp_path / "arc", "a.arc", [*same, ("http://b/", "20000101000000", HEAD.replace(b"x", b"9") + b"x" * 1000), *[("http://c/", "20010101000000", HEAD + b"short")] * 2])
    for rows_in_broadcast in (10, 0):
        monkeypatch.setattr(archives, "BROADCAST_ROWS", rows_in_broadcast)
        rows = archives.to_warc(archives.read_arc(spark, str(tmp_path / "arc"))).count()
        assert rows == 7
    rows = converted(spark, tmp_path)
    assert len({r.headers["WARC-Record-ID"] for r in rows}) == 6
    assert Counter(r.headers["WARC-Type"] for r in rows) == {"revisit": 3, "response": 3}
    kept = next(r.headers for r in rows if r.headers["WARC-Type"] == "response" and len(r.payload) == 1000)
    assert kept["WARC-Target-URI"] == "http://a/"
    assert {r.headers["WARC-Refers-To"] for r in rows if r.headers["WARC-Type"] == "revisit"} == {kept["WARC-Record-ID"]}
    # Another order lets the other address keep the payload.
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "other"), order=F.col("url"))
    kept = [r.headers["WARC-Target-URI"] for r in archives.read_warc(spark, str(tmp_path / "other")).collect() if r.payload and len(r.payload) == 1000]
    assert kept == ["http://b/"]


def test_an_archive_without_records(spark, tmp_path):
    arc(tmp_path / "arc", "a.arc", [])
    assert converted(spark, tmp_path) == []
