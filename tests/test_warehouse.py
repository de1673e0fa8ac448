"""The set-based warehouse load against a literal, batch-by-batch replay of the loader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobmarket.operators import analytics as A
from jobmarket.operators.warehouse import Warehouse, check_constraints
from jobmarket.plans import inputs


def replay(rows):
    """Load batches in order: merge each batch into staging, then offer every staged row of
    each touched slug (slugs by their first seq in the batch, rows by first arrival)."""
    rows = sorted((r for r in rows if r["job_id"]), key=lambda r: (r["batch_no"], r["seq"]))
    state, fact, report, companies, skills = {}, {}, {}, set(), set()
    for n in sorted({r["batch_no"] for r in rows}):
        batch = [r for r in rows if r["batch_no"] == n]
        first_seq = {}
        for r in batch:
            key = (r["keyword_slug"], r["job_id"])
            entry = state.setdefault(key, {"first": (n, r["seq"])})
            entry["row"] = r
            first_seq.setdefault(r["keyword_slug"], r["seq"])
        for slug in sorted(first_seq, key=first_seq.get):
            offered = sorted((k for k in state if k[0] == slug), key=lambda k: state[k]["first"])
            inserted = skipped = 0
            for key in offered:
                row = state[key]["row"]
                companies.add(row["company"] or "Unknown")
                if key[1] in fact:
                    skipped += 1
                    continue
                fact[key[1]] = (n, slug, state[key]["first"][1], row["title"], row["scraped_at"])
                for s in row["skills"] or []:
                    s = (s or "").strip().lower()
                    if s:
                        skills.add(s)
                inserted += 1
            report[(n, slug)] = (inserted, skipped)
    return fact, report, companies, skills


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_replay(spark, data_root, folder):
    log = inputs.staged_postings(spark, f"{data_root}/{folder}")
    fact, report, companies, skills = replay(log.collect())
    wh = Warehouse(log)
    got_fact = {r["job_id"]: (r["batch_no"], r["keyword_slug"], r["first_seq"], r["title"], r["scraped_at"])
                for r in wh.fact_insert_new().collect()}
    assert got_fact == fact
    got_report = {(r["batch_no"], r["keyword_slug"]): (r["inserted"], r["skipped"])
                  for r in wh.load_report().collect()}
    assert got_report == report
    assert {r["company_name"] for r in wh.dim_company.collect()} == companies
    assert {r["skill_name"] for r in wh.dim_skill.collect()} == skills


def test_constraints_and_sums(spark, small_dir):
    wh = Warehouse(inputs.staged_postings(spark, small_dir))
    checks = check_constraints(wh.tables()).collect()
    assert checks and all(r["violations"] == 0 for r in checks)
    n_fact = wh.fact.count()
    for report in (A.jobs_by_city(wh), A.jobs_by_experience(wh), A.top_companies(wh), A.daily_trend(wh)):
        col = "jobs_scraped" if "jobs_scraped" in report.columns else "job_count"
        assert sum(r[col] for r in report.collect()) == n_fact
    assert sum(r["skills_count"] for r in wh.fact.collect()) >= wh.bridge.count()


STAGING_TEXT = ["url", "keyword", "title", "company", "job_type", "location_raw", "location_city",
                "posted_date_raw", "scraped_at", "cleaned_at", "experience_label"]


def staging_frame(spark, rows, ddl):
    """A staging log from a few columns; the other cleaned fields get placeholder values."""
    log = spark.createDataFrame(rows, ddl)
    for c in STAGING_TEXT:
        if c not in log.columns:
            log = log.withColumn(c, F.lit("x"))
    return (log.withColumn("skills", F.array().cast("array<string>")).withColumn("skills_count", F.lit(0))
            .withColumn("experience_min", F.lit(None).cast("int")).withColumn("experience_max", F.lit(None).cast("int"))
            .withColumn("days_ago", F.lit(None).cast("int")))


def test_experience_levels(spark):
    # Labels made up for the test: two seeded exceptions, a parsed range and a single value.
    labels = ["2 years", "2-2 years", "1-7 years", "1-8 years", "9 years", "", "UNKNOWN", "Fresh graduate"]
    log = staging_frame(spark, [(1, i, "s", f"j{i}", label) for i, label in enumerate(labels)],
                        "batch_no int, seq bigint, keyword_slug string, job_id string, experience_label string")
    levels = {r["label"]: r["level"] for r in Warehouse(log).dim_experience.collect()}
    assert levels["2 years"] == "entry"
    assert levels["2-2 years"] == "mid"
    assert levels["1-7 years"] == "mid"
    assert levels["1-8 years"] == "entry"
    assert levels["9 years"] == "lead"
    assert levels["Not specified"] == "unknown"
    assert levels["Fresh graduate"] == "unknown"
    assert "" not in levels and "UNKNOWN" not in levels
    assert len(levels) == 31 + 4


def test_dim_date_attributes(spark):
    log = staging_frame(spark, [(1, 0, "s", "j", "2027-01-01T01:00:00+03:00")],
                        "batch_no int, seq bigint, keyword_slug string, job_id string, scraped_at string")
    (d,) = Warehouse(log).dim_date.collect()
    assert str(d["full_date"]) == "2027-01-01"
    assert (d["year"], d["week"], d["day_of_week"], d["day_name"], d["is_weekend"]) == (2027, 53, 4, "Friday", False)
    assert d["month_name"] == "January" and d["quarter"] == 1


def test_batch_writer_is_idempotent(spark, small_dir, tmp_path):
    from jobmarket.sources import sinks
    log = inputs.staged_postings(spark, small_dir)
    wh = Warehouse(log)
    path = str(tmp_path / "wh")
    first = sinks.write_warehouse_batches(wh, path)
    assert first and sinks.write_warehouse_batches(wh, path) == []
    stored = sinks.read_warehouse_batches(spark, path)
    assert stored.fact.count() == wh.fact.count()
    assert stored.bridge.count() == wh.bridge.count()
    assert stored.dim_experience.count() == wh.dim_experience.count()
    assert sorted(A.top_skills(stored).collect()) == sorted(A.top_skills(wh).collect())


def test_batch_loads_equal_full_load(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from jobmarket.operators.warehouse import BatchLoad
    from jobmarket.sources import sinks
    full_log = inputs.staged_postings(spark, small_dir)
    batches = [r[0] for r in full_log.select("batch_no").distinct().orderBy("batch_no").limit(12).collect()]
    log = full_log.filter(F.col("batch_no") <= batches[-1])
    path = str(tmp_path / "wh")
    reports = []
    for n in batches:
        known = log.filter(F.col("batch_no") < n).filter("job_id != ''").select("keyword_slug", "job_id").distinct()
        try:
            loaded = sinks.read_warehouse_batches(spark, path, before=n).fact.select("job_id")
        except Exception:
            loaded = spark.createDataFrame([], "job_id string")
        load = BatchLoad(log.filter(F.col("batch_no") == n), batch_no=n, known_keys=known, loaded_ids=loaded)
        sinks.write_batch_load(load, path)
        if n == batches[0]:
            sinks.write_batch_load(load, path)
        reports += load.load_report().collect()
    full = Warehouse(log)
    stored = sinks.read_warehouse_batches(spark, path)
    for got, want in ((stored.fact, full.fact.drop("batch_no")), (stored.bridge, full.bridge.drop("batch_no")),
                      (stored.dim_company, full.dim_company.drop("batch_no")),
                      (stored.dim_date, full.dim_date.drop("batch_no")),
                      (stored.dim_experience, full.dim_experience.drop("batch_no")),
                      (stored.dim_skill, full.dim_skill.drop("batch_no"))):
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
    assert sorted(tuple(r) for r in reports) == sorted(tuple(r) for r in full.load_report().collect())
