"""Archives: exact round trip, revisits, and ZIP64 directories."""

import hashlib
import zipfile

from pyarrow import fs

from churnlens.llm import web_archives as w

# Made-up pages: copies long and short, empty, null and repeated rows, header-like and odd text.
PAGES = [(5, "http://a", "x" * 100), (3, "http://b\r\nInjected: 1", "x" * 100), (9, None, "x" * 100), (4, "u", "y" * 99),
         (2, "u", "y" * 99), (7, "é", ""), (8, "u", None), (None, "u", "é\r\n\r\nWARC/1.1\r\n" * 30), (3, "http://b", "x" * 100),
         (1, "u", "z" * 200_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    got = w.read_archives(w.write_archives(pages)).collect()
    assert sorted((r.page_id or 0, r.url or "", r.payload_bytes) for r in got) == \
        sorted((i or 0, u or "", len((h or "").encode())) for i, u, h in PAGES)
    for r in got:
        body = next((h or "").encode() for i, _, h in PAGES if i == r.page_id)
        assert r.payload_digest == hashlib.sha256(body).hexdigest()
        revisit = body == b"x" * 100 and r.page_id != 3
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", 3, None) if revisit else ("response", None, body))


def test_no_pages(spark):
    assert w.read_archives(w.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_zip64_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    path = str(tmp_path / "large.zip")
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("packed", b"p" * 500, zipfile.ZIP_DEFLATED)
        archive.writestr("one", b"a" * 300)
        archive.writestr("two", b"b" * 10)
    assert b"PK\6\6" in open(path, "rb").read()
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = w.zip_members(file)
        assert {name: w.read_range(file, *place) for name, place in members.items()} == {"one": b"a" * 300, "two": b"b" * 10}
