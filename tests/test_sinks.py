"""Writers and bounded consumption: envelope export, drain with a cap, constraint checks."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from jobmarket.operators.merge import upsert_staging
from jobmarket.operators.warehouse import Warehouse, check_constraints
from jobmarket.plans import inputs
from jobmarket.plans import topic as topic_jobs
from jobmarket.sources import sinks


def test_envelopes_hold_state_in_first_arrival_order(spark, small_dir, tmp_path):
    log = inputs.staged_postings(spark, small_dir)
    out = str(tmp_path / "envelopes")
    sinks.write_envelopes(log, out, "2027-01-01T00:00:00+00:00")
    summary = {r["keyword_slug"]: r for r in sinks.envelope_summary(log).collect()}
    state = {(r["keyword_slug"], r["job_id"]): r for r in upsert_staging(log).collect()}
    files = glob.glob(f"{out}/keyword_slug=*/*.txt")
    assert len(files) == len(summary)
    for f in files:
        slug = f.split("keyword_slug=")[1].split("/")[0]
        doc = json.load(open(f, encoding="utf-8"))
        assert doc["metadata"]["total_jobs"] == summary[slug]["total_jobs"] == len(doc["jobs"])
        assert [j["job_id"] for j in doc["jobs"]] == summary[slug]["job_ids"]
        for j in doc["jobs"]:
            assert j["title"] == state[(slug, j["job_id"])]["title"]


def test_drain_with_cap_then_resume(spark, small_dir, tmp_path):
    messages = inputs.topic_messages(spark, small_dir)
    total = messages.count()
    run = str(tmp_path / "drain")
    first = topic_jobs.drain(spark, messages, run, max_messages=10).first()
    assert (first["messages_read"], first["stopped_by"]) == (10, "max")
    assert first["decoded"] + first["quarantined"] == 10
    second = topic_jobs.drain(spark, messages, run, max_messages=15).first()
    assert (second["messages_read"], second["stopped_by"]) == (15, "max")
    third = topic_jobs.drain(spark, messages, run).first()
    assert third["decoded"] + third["quarantined"] == third["messages_read"]
    assert third["messages_read"] == total - 25 and third["stopped_by"] == "idle"
    assert third["staged_rows"] == topic_jobs.stream_to_staging(spark, small_dir).count()
    assert topic_jobs.drain(spark, messages, run).first()["messages_read"] == 0


def test_constraint_violations_are_counted(spark, small_dir):
    wh = Warehouse(inputs.staged_postings(spark, small_dir))
    tables = wh.tables()
    fact = tables["fact_job_postings"]
    # Rows made up for the test: a duplicated posting, an orphan company id and a long title.
    bad = fact.limit(1).withColumn("company_id", F.lit(-1).cast("long")).withColumn("title", F.lit("x" * 300))
    tables["fact_job_postings"] = fact.unionByName(bad)
    got = {(r["table_name"], r["check"]): r["violations"] for r in check_constraints(tables).collect()}
    assert got[("fact_job_postings", "unique:job_id")] == 2
    assert got[("fact_job_postings", "fk:company_id")] == 1
    assert got[("fact_job_postings", "width:title")] == 1
    assert got[("dim_company", "unique:company_name")] == 0
