"""Keyed merges: counters for repeats, replays and batching invariance."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmarket.operators import merge as M
from jobmarket.plans import inputs

LOG_DDL = "batch_no int, seq bigint, keyword_slug string, job_id string, title string"


def staging_log(spark, rows):
    from jobmarket.operators.cleaning import CLEANED_FIELDS
    df = spark.createDataFrame(rows, LOG_DDL)
    for c in CLEANED_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("array<string>" if c == "skills" else
                                                   "int" if c in ("skills_count", "experience_min", "experience_max",
                                                                  "days_ago") else "string"))
    return df


def test_merge_counts_repeats(spark):
    # State {a}; then a batch a, b, b and a blank id: 1 appended, 2 updated, 2 in total.
    log = staging_log(spark, [(1, 0, "s", "a", "t0"), (2, 0, "s", "a", "t1"), (2, 1, "s", "b", "t2"),
                              (2, 2, "s", "b", "t3"), (2, 3, "s", "", "t4")])
    got = {r["batch_no"]: (r["appended"], r["updated"], r["total"]) for r in M.merge_counts(log).collect()}
    assert got == {1: (1, 0, 1), 2: (1, 2, 2)}
    state = {r["job_id"]: (r["title"], r["first_batch_no"], r["first_seq"], r["last_batch_no"])
             for r in M.upsert_staging(log).collect()}
    assert state == {"a": ("t1", 1, 0, 2), "b": ("t3", 2, 1, 2)}


def test_null_overwrites(spark):
    log = staging_log(spark, [(1, 0, "s", "a", "old"), (2, 0, "s", "a", None)])
    (row,) = M.upsert_staging(log).collect()
    assert row["title"] is None


def test_replay_and_batching_do_not_change_state(spark, small_dir):
    log = inputs.staged_postings(spark, small_dir)
    base = sorted(M.upsert_staging(log).collect())
    replayed = log.unionByName(log.filter(F.col("batch_no") % 2 == 0))
    assert sorted(M.upsert_staging(replayed).collect()) == base
    assert sorted(M.upsert_staging(log.repartition(7, "seq")).collect()) == base


def test_as_of_batch(spark, small_dir):
    log = inputs.staged_postings(spark, small_dir)
    top = log.agg(F.max("batch_no")).first()[0]
    assert sorted(M.staging_as_of_batch(log, top).collect()) == sorted(M.upsert_staging(log).collect())
    assert M.staging_as_of_batch(log, 0).count() == 0


def test_raw_merges(spark):
    raw = spark.createDataFrame(
        [(0, 1, "a", "T1", "C1", ["x"], "Data Engineer"), (1, 2, "a", "T2", "C2", ["y"], "data engineer"),
         (2, 2, "", "T3", None, None, "Data Engineer"), (3, 3, None, "T4", None, None, "Data Engineer")],
        "seq bigint, batch_no int, job_id string, title string, company string, skills array<string>, keyword string")
    for c in ["location", "job_type", "experience", "posted_date", "url", "scraped_at"]:
        raw = raw.withColumn(c, F.lit(c))
    last = {(r["keyword_slug"], r["job_id"]): r for r in M.upsert_raw(raw).collect()}
    assert last[("data_engineer", "a")]["title"] == "T2" and last[("data_engineer", "a")]["versions"] == 2
    assert last[("data_engineer", "a")]["first_seq"] == 0
    assert ("data_engineer", "") in last and ("data_engineer", None) in last
    partial = {(r["keyword_slug"], r["job_id"]): r for r in M.refresh_columns(raw).collect()}
    assert partial[("data_engineer", "a")]["title"] == "T1"
    assert partial[("data_engineer", "a")]["skills"] == ["y"]


def test_only_new_batches_are_written(spark, small_dir, tmp_path):
    from jobmarket.plans import staging
    log, out = spark.read.parquet(f"{small_dir}/staged_postings.parquet"), str(tmp_path / "staging")
    last = log.agg({"batch_no": "max"}).first()[0]
    files = lambda: {str(path) for path in (tmp_path / "staging").rglob("*.parquet")}
    log.filter(f"batch_no < {last}").write.parquet(str(tmp_path / "early" / "staged_postings.parquet"))
    staging.upsert_staging(spark, str(tmp_path / "early"), out)
    early = files()
    state = staging.upsert_staging(spark, small_dir, out)
    assert {path.split("batch=")[1].split("/")[0] for path in files() - early} == {str(last)}
    assert sorted(map(str, state.collect())) == sorted(map(str, staging.upsert_staging(spark, small_dir).collect()))
    whole = files()
    staging.upsert_staging(spark, small_dir, out)
    assert files() == whole
