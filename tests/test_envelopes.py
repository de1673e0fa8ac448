"""Envelope jobs against a brute-force reading of the same files with Python's json module."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from jobmarket.plans import files as jobs
from jobmarket.plans import inputs

REQUIRED = ["job_id", "title", "company", "location", "job_type", "experience", "skills", "posted_date", "url",
            "scraped_at"]


def load(content):
    try:
        doc = json.loads(content)
    except (ValueError, TypeError):
        return None
    return doc


def jobs_of(doc):
    if not isinstance(doc, dict) or not isinstance(doc.get("jobs"), list):
        return None
    return doc["jobs"]


def missing(job, field):
    if not isinstance(job, dict) or field not in job or job[field] is None:
        return True
    return isinstance(job[field], str) and job[field] in ("", "Unknown")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def envelope(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    rows = inputs.envelope_files(spark, data_dir).collect()
    return data_dir, {r["file_name"]: (r["stage"], load(r["content"])) for r in rows}


def test_quality_matches_json(spark, envelope):
    data_dir, docs = envelope
    raw = {f: d for f, (stage, d) in docs.items() if stage == "raw"}
    completeness = {(r["file_name"], r["field"]): r["missing"] for r in jobs.field_completeness(spark, data_dir).collect()}
    expected = {}
    for f, d in raw.items():
        for field in REQUIRED:
            n = sum(missing(j, field) for j in (jobs_of(d) or []))
            if n:
                expected[(f, field)] = n
    assert completeness == expected
    dups = {r["file_name"]: r["duplicates"] for r in jobs.duplicate_ids(spark, data_dir).collect()}
    for f, d in raw.items():
        js = jobs_of(d) or []
        if js:
            ids = Counter((j.get("job_id") if isinstance(j, dict) else None) or "" for j in js)
            assert dups[f] == sum(1 for n in ids.values() if n > 1)
    gate = {(r["file_name"], r["field"]): r["reason"] for r in jobs.quality_gate(spark, data_dir).collect()}
    expected_gate = {}
    for f, d in raw.items():
        js = jobs_of(d)
        if d is None:
            expected_gate[(f, None)] = "Unreadable file"
        elif not js:
            expected_gate[(f, None)] = "0 jobs"
        else:
            for field in ("title", "company", "url"):
                if sum(missing(j, field) for j in js) * 2 > len(js):
                    expected_gate[(f, field)] = "missing"
    assert gate == expected_gate


def test_scan_staging_and_strict_load(spark, envelope):
    data_dir, docs = envelope
    staging = {f: d for f, (stage, d) in docs.items() if stage == "staging"}
    got = {(r["file_name"], r["job_id"]): r["position"] for r in jobs.scan_staging(spark, data_dir).collect()}
    expected = {}
    for f, d in staging.items():
        for i, j in enumerate(jobs_of(d) or []):
            jid = j.get("job_id") if isinstance(j, dict) else None
            if isinstance(jid, str) and jid:
                expected[(f, jid)] = i
    assert got == expected
    seen, report = set(), {}
    for f in sorted(staging):
        js = jobs_of(staging[f])
        if js is None:
            report[f] = (0, 0, True)
            continue
        inserted = 0
        for j in js:
            jid = j.get("job_id") if isinstance(j, dict) else None
            if isinstance(jid, str) and jid and jid not in seen:
                seen.add(jid)
                inserted += 1
        report[f] = (inserted, len(js) - inserted, False)
    got_load = {r["file_name"]: (r["inserted"], r["skipped"], r["error"]) for r in jobs.load_staging_files(spark, data_dir).collect()}
    assert got_load == report


def test_backfill_first_positions(spark, envelope):
    data_dir, docs = envelope
    order, rank = {}, 0
    for f in sorted(f for f, (stage, _) in docs.items() if stage == "raw"):
        for j in jobs_of(docs[f][1]) or []:
            rank += 1
            jid = j.get("job_id") if isinstance(j, dict) else None
            if isinstance(jid, str) and jid:
                order.setdefault(jid, []).append(rank)
    got = jobs.backfill_raw_to_staging(spark, data_dir).collect()
    assert {r["job_id"] for r in got} == set(order)
    for r in got:
        assert r["first_pos"] in order[r["job_id"]]


def test_every_listed_job_feeds_the_dimensions(spark, tmp_path):
    """A staging file made up for the test, which lists one id twice."""
    import json

    from jobmarket.plans import files as jobs
    from jobmarket.sources.sinks import read_warehouse_batches
    listed = [{"job_id": "a", "title": "first", "company": "One", "scraped_at": "2026-09-01T00:00:00+00:00", "skills": ["sql"]},
              {"job_id": "a", "title": "second", "company": "Two", "scraped_at": "2026-09-02T00:00:00+00:00", "skills": ["go"]},
              {"job_id": "", "company": "No id"}]
    rows = [("x/staging/staging_k.json", "staging", json.dumps({"metadata": {}, "jobs": listed}))]
    files = spark.createDataFrame(rows, "file_name string, stage string, content string").selectExpr("file_name", "stage", "timestamp'2026-09-03' written_at", "content")
    files.write.parquet(str(tmp_path / "envelope_files.parquet"))
    report = jobs.load_staging_files(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [(r.inserted, r.skipped, r.error) for r in report] == [(1, 2, False)]
    loaded = read_warehouse_batches(spark, str(tmp_path / "out"))
    assert [r.title for r in loaded.fact.collect()] == ["first"]
    assert {r.company_name for r in loaded.dim_company.collect()} == {"One", "Two"}
    assert {str(r.full_date) for r in loaded.dim_date.collect()} == {"2026-09-01", "2026-09-02"}
    assert [r.skill_name for r in loaded.dim_skill.collect()] == ["sql"]
