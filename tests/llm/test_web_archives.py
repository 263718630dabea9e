"""Web archives: round trips of pages made up for the tests, and ZIP files of other writers."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from tabulon.llm import web_archives

SCHEMA = "page_id bigint, url string, html string, digest int, response string"


def test_records_come_back_whole(spark, tmp_path):
    same = "<p>Çok okunan bir made-up page</p>"
    rows = [(i, f"http://a.example/{i}", same) for i in range(50)]
    rows += [(60, "http://a.example/a b\r\nWARC-Type: revisit%20%41", "one"), (61, None, None), (62, "", ""), (63, "x", "\r\n\r\nWARC/1.1\r\n"),
             (64, "x", "long " * 1_200_000), (65, "y", "twice"), (65, "y", "twice"), (None, "z", same), (None, "z", "alone")]
    pages = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    packages = web_archives.write_packages(pages, str(tmp_path / "packages"))
    found = [tuple(r) for r in web_archives.read_packages(packages).collect()]

    want = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        last = max((i for i, _, h in rows if (h or "").encode() == payload and i is not None), default=None)
        revisit = last is not None and page_id != last
        want.append((page_id, url, "revisit" if revisit else "response", last if revisit else None, len(payload),
                     base64.b32encode(hashlib.sha1(payload).digest()).decode(), None if revisit else payload))
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert packages.agg({"records": "sum"}).first()[0] == len(rows)


def test_short_payloads_are_written_out(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", 1, ""), (2, "u", "ab", 1, ""), (3, "u", "abc", 1, ""), (4, "u", "abc", 1, "")], SCHEMA)
    packages = web_archives.write_packages(pages, str(tmp_path / "packages"), least_revisit_bytes=3)
    found = {r["page_id"]: r["refers_to"] for r in web_archives.read_packages(packages).collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark, tmp_path):
    packages = web_archives.write_packages(spark.createDataFrame([], SCHEMA), str(tmp_path / "packages"))
    assert web_archives.read_packages(packages).count() == 0


@pytest.mark.parametrize("large", [False, True])
def test_members_are_found_without_unpacking(monkeypatch, large):
    if large:  # a tiny limit makes the writer use the fields for archives beyond 4 GB
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.comment = b"made up for the test"
        package.writestr("packed", b"not stored " * 9, zipfile.ZIP_DEFLATED)
        with package.open("first", "w", force_zip64=True) as member:
            member.write(b"12345")
        package.writestr("döner", b"second member")
        package.writestr("empty", b"")
    raw = data.getvalue()
    assert (b"PK\6\6" in raw) == large
    members = web_archives.stored_members(pa.PythonFile(io.BytesIO(raw), "r"), len(raw))
    assert {name: raw[at:at + size] for name, (at, size) in members.items()} == {
        "first": b"12345", "döner": b"second member", "empty": b""}


def test_damage_is_noticed():
    with pytest.raises(ValueError, match="no central directory"):
        web_archives.stored_members(pa.PythonFile(io.BytesIO(b"text" * 50), "r"), 200)
    from datetime import datetime
    data = web_archives.record(7, "u", None, hashlib.sha1(b"abc").digest(), 3, b"abc", datetime(2020, 1, 1))
    assert web_archives.parse_record(data)[0] == 7
    with pytest.raises(ValueError, match="damaged record"):
        web_archives.parse_record(data.replace(b"abc", b"abd"))
