"""Quality profile and gate over envelope files made up for the test."""

from __future__ import annotations

import json
from jobmarket.sources import envelopes as E


def files(spark, docs):
    rows = [(name, "raw", content) for name, content in docs]
    return (spark.createDataFrame(rows, "file_name string, stage string, content string")
            .selectExpr("file_name", "stage", "current_timestamp() as written_at", "content"))


def job(**fields):
    base = {"job_id": "j", "title": "t", "company": "c", "location": "l", "job_type": "f", "experience": "e",
            "skills": ["s"], "posted_date": "p", "url": "u", "scraped_at": "x", "keyword": "k"}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


def test_scan_raw_keeps_string_skills(spark):
    # A document made up for the test, with non-string skill items.
    doc = json.dumps({"jobs": [{"job_id": "a", "skills": ["x", 7, None, "y"], "title": None},
                               {"job_id": "b", "skills": "python"}]})
    rows = E.scan_raw(files(spark, [("f.json", doc)])).orderBy("position").collect()
    assert rows[0]["skills"] == ["x", "y"] and rows[0]["title"] is None
    assert rows[1]["skills"] is None and rows[1]["position"] == 1


def test_publish_files(spark, tmp_path):
    from jobmarket.plans.files import publish_files
    # Files made up for the test: one readable, one truncated, one without a jobs list.
    docs = [("a.json", json.dumps({"jobs": [job(job_id="a"), job(job_id="")]})), ("b.json", "{"),
            ("c.json", json.dumps({"metadata": {}}))]
    count, unreadable = publish_files(files(spark, docs), path=str(tmp_path / "topic"))
    assert count == 2
    assert sorted(r["file_name"] for r in unreadable.collect()) == ["b.json", "c.json"]
    written = spark.read.parquet(str(tmp_path / "topic")).collect()
    assert sorted((r["key"] or b"") for r in written) == [b"", b"a"]
