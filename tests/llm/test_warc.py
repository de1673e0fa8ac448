import gzip
import hashlib
import io

import pytest

from jobmarket.llm import warc

PAGES = [(1, "http://a/x y", "<p>é</p>" * 300), (2, None, "<p>é</p>" * 300), (3, "http://b", "<p>é</p>" * 300), (4, "http://c", "short"), (5, "http://c", "short"),
         (6, "http://d", None), (None, "http://e", "no id " * 400), (7, "http://f", "x" * 700_000), (8, "http://f", "z" * 1200), (8, "http://f", "z" * 1200)]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc"))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return warc.write_archives(pages, folder)


def test_round_trip(archived):
    found = {r.page_id: r for r in warc.read_archives(archived).collect()}
    assert len(found) == len({p[0] for p in PAGES})
    for page_id, _, html in PAGES:
        row, data = found[None if page_id is None else str(page_id)], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == data
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {"1": "3", "2": "3"}
    assert found["1"].url == "http://a/x%20y"


def test_members_are_plain_gzip(archived):
    for row in archived.collect():
        text = gzip.open(row.path).read()
        assert text.count(b"WARC/1.1\r\n") == row.records


def records(count=6):
    return [warc.record(str(i), "http://x", f"page {i} ".encode() * 50, hashlib.sha1(f"page {i} ".encode() * 50).hexdigest(), None, "2026-01-01T00:00:00Z")
            for i in range(count)]


def salvaged(data):
    found = list(warc.Archive(io.BytesIO(data), len(data)))
    assert [f.start for f in found] == [sum(x.length for x in found[:i]) for i in range(len(found))]
    assert sum(f.length for f in found) == len(data)
    return [f.headers["warc-record-id"][10:-1] if f.headers else "gap" for f in found]


@pytest.mark.parametrize("pack", [gzip.compress, bytes])
def test_damage_costs_only_the_records_it_hits(pack):
    parts = [pack(r) for r in records()]
    whole = b"".join(parts)
    assert salvaged(whole) == list("012345")
    at = len(parts[0]) + len(parts[1]) - 60
    hurt = whole[:at] + b"\x00\xff" * 5 + whole[at + 10:]  # corrupted for this test
    assert salvaged(hurt) == ["0", "gap", "2", "3", "4", "5"]
    assert salvaged(whole[:-20]) == ["0", "1", "2", "3", "4", "gap"]
    assert salvaged(b"noise" + whole) == ["gap", *"012345"]
    assert salvaged(parts[0] + parts[1][30:] + b"".join(parts[2:])) == ["0", "gap", "2", "3", "4", "5"]
    assert salvaged(b"nothing here") == ["gap"] and salvaged(b"") == []


def test_wrong_digest_is_damage():
    good, bad = records(2)
    assert salvaged(gzip.compress(bad.replace(b"page 1", b"page 9", 1)) + gzip.compress(good)) == ["gap", "0"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, str(tmp_path))).count() == 0
