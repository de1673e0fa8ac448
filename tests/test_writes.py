"""What jobs write, read back; retries; and results that follow their tables' files."""

from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F
from jobmarket.operators.warehouse import Warehouse
from jobmarket.plans import files, inputs, postings, staging, topic
from jobmarket.sources import envelopes, sinks

FILES = "file_name string, stage string, written_at timestamp, content string"


def raw_file(spark, *contents):
    return spark.createDataFrame([(f"{i}.json", "raw", None, content) for i, content in enumerate(contents)], FILES)


def test_states_are_written_by_slug(spark, small_dir, tmp_path):
    state = postings.upsert_raw(spark, small_dir, str(tmp_path / "raw"))
    assert state.count() == spark.read.parquet(str(tmp_path / "raw")).count() > 0
    odd = spark.createDataFrame([("", "a"), ("2024", "b")], "keyword_slug string, job_id string")
    assert {r.keyword_slug for r in sinks.write_state_by_slug(odd, str(tmp_path / "odd")).collect()} == {"", "2024"}
    assert staging.upsert_staging(spark, small_dir, str(tmp_path / "staging")).count() > 0
    batches = spark.read.parquet(str(tmp_path / "staging"))
    assert batches.filter("batch != batch_no").count() == 0


def test_a_run_taken_back_leaves_the_others(spark, small_dir, tmp_path):
    whole = staging.warehouse(spark, small_dir)
    run = whole.inserted.agg(F.min("batch_no")).first()[0]
    removed = staging.rollback_run(spark, small_dir, run, str(tmp_path / "without"))
    fact, bridge = (spark.read.parquet(str(tmp_path / "without" / name)) for name in ("fact_job_postings", "bridge_job_skill"))
    assert removed.count() == whole.inserted.filter(F.col("batch_no") == run).count() > 0
    assert fact.join(removed, "posting_id").count() == bridge.join(removed, "posting_id").count() == 0
    assert fact.count() + removed.count() == whole.fact.count()
    assert bridge.count() + removed.agg(F.sum("skill_links")).first()[0] == whole.bridge.count()
    assert staging.rollback_run(spark, small_dir, 10_000).count() == 0


def test_history_is_written_with_one_open_version_each(spark, small_dir, tmp_path):
    history = staging.posting_history(spark, small_dir, str(tmp_path / "history"))
    assert spark.read.parquet(str(tmp_path / "history")).count() == history.count()
    assert history.filter("to_batch is null").count() == history.select("keyword_slug", "job_id").distinct().count() > 0


def test_loads_are_written_and_repeat_nothing(spark, small_dir, tmp_path):
    for name, load in (("log", staging.load_warehouse), ("files", files.load_staging_files)):
        inserted = load(spark, small_dir, str(tmp_path / name)).agg(F.sum("inserted")).first()[0]
        for _ in range(2):
            stored = sinks.read_warehouse_batches(spark, str(tmp_path / name))
            assert stored.fact.count() == inserted > 0
            assert "created_at" in stored.dim_company.columns
            load(spark, small_dir, str(tmp_path / name))


def test_a_drain_starts_after_the_last_one(spark, small_dir, tmp_path):
    total = messages_read = spark.read.parquet(f"{small_dir}/topic_messages.parquet").count()
    first = topic.stream_drain(spark, small_dir, 100, str(tmp_path / "state")).first()
    assert (first.messages_read, first.stopped_by) == (100, "max")
    assert topic.stream_drain(spark, small_dir, None, str(tmp_path / "state")).first().messages_read == total - 100
    assert topic.stream_drain(spark, small_dir, None, str(tmp_path / "state")).first().messages_read == 0
    decoded = topic.scan_topic(spark, small_dir, str(tmp_path / "scan")).count()
    assert decoded + spark.read.parquet(str(tmp_path / "scan/quarantine")).count() == messages_read


def test_reports_follow_changed_files_and_read_few_columns(spark, small_dir, medium_dir, tmp_path):
    table = tmp_path / "staged_postings.parquet"
    shutil.copyfile(f"{small_dir}/staged_postings.parquet", table)
    before = staging.jobs_by_city(spark, str(tmp_path)).agg(F.sum("job_count")).first()[0]
    shutil.copyfile(f"{medium_dir}/staged_postings.parquet", table)
    assert staging.jobs_by_city(spark, str(tmp_path)).agg(F.sum("job_count")).first()[0] > before
    plan = staging.jobs_by_city(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "location_city" in plan and "posted_date_raw" not in plan and "skills" not in plan


def test_files_of_any_size_and_only_whole_json(spark):
    job = json.dumps({"job_id": "x", "title": "t" * 900})
    contents = ['{"metadata": {"keyword": "k"}, "jobs": [%s]}' % ", ".join([job] * 150_000), '{"jobs": [{"job_id": "a"}]} xyz',
                '{"jobs": [{"job_id": "a", "job_id": "b"}], "metadata": null}', '{"jobs": [', "", None, "[1]", '{"jobs": 3}']
    table = raw_file(spark, *contents)
    assert len(contents[0]) > 135_000_000
    found = envelopes.scan_raw(table).groupBy("file_name").agg(F.count("*").alias("n"), F.max("job_id").alias("id"), F.max("meta_keyword").alias("k"))
    assert {tuple(r) for r in found.collect()} == {("0.json", 150_000, "x", "k"), ("2.json", 1, "b", None)}
    assert {r.file_name for r in envelopes.unreadable(table, "raw").collect()} == {"1.json", "3.json", "4.json", "5.json"}


def test_report_options(spark, small_dir):
    assert staging.top_companies(spark, small_dir, k=3).count() == 3
    few = staging.market_kpis(spark, small_dir, date_from="2026-09-10", date_to="2026-09-20").first()
    assert 0 < few.postings < staging.market_kpis(spark, small_dir).first().postings
    assert staging.rising_skills(spark, small_dir, split="2026-10-01", min_mentions=1).count() > 0


def test_sketches_count_well_at_every_size(spark):
    from jobmarket.operators.approx import _distinct
    for size in (90, 4_000, 200_000):
        found = spark.range(1).select(_distinct(spark.range(size), "id")).first()[0]
        assert abs(found - size) <= (0 if size <= 4_000 else 0.02 * size)


def test_many_small_batches_share_tasks(spark, small_dir, tmp_path):
    """Every task reports to the driver, so their number must not grow with that of the batches."""
    one = inputs.staged_postings(spark, small_dir).filter("job_id <> ''").limit(1).drop("batch_no", "seq", "job_id")
    log = one.crossJoin(spark.range(1, 101).selectExpr("cast(id as int) batch_no", "id seq", "concat('job-', id) job_id"))
    sinks.write_warehouse_batches(Warehouse(log), str(tmp_path / "warehouse"))
    files = list((tmp_path / "warehouse" / "fact_job_postings").glob("batch_no=*/part-*"))
    assert len(files) == 100
    assert len({file.name.split("-")[1] for file in files}) <= 64
