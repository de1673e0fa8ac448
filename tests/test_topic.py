"""Message encoding and decoding, and the stream consumer against its batch equivalent."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from jobmarket.plans import inputs, topic as plans
from jobmarket.sources import messages
from jobmarket.streaming import consumer


def test_decode_reasons(spark):
    # Message values made up for the test, one per failure kind.
    values = [None, b"\xff\xfe", b"{broken", b"[1, 2]", json.dumps({"job_id": "a", "skills": ["x", 1]}).encode()]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value binary")
    reasons = [r[0] for r in df.orderBy("offset").select(messages.decode_reason("value")).collect()]
    assert reasons == ["null_value", "invalid_utf8", "invalid_json", "not_object", None]


def test_encode_round_trip(spark, small_dir):
    raw = inputs.raw_postings(spark, small_dir)
    enc = messages.encode_messages(raw).join(raw, "seq")
    for r in enc.collect():
        doc = json.loads(r["value"].decode("utf-8"))
        assert set(doc) == set(messages.MESSAGE_FIELDS) | {"_source_file", "_pipeline_stage"}
        for c in messages.MESSAGE_FIELDS:
            assert doc[c] == r[c]
        assert doc["_source_file"] == r["source_file"].rsplit("/", 1)[-1]
        assert r["key"] == (r["job_id"].encode() if r["job_id"] else None)


def test_replayed_micro_batch_is_idempotent(spark, small_dir, tmp_path):
    writer = consumer.StagingBatchWriter(str(tmp_path / "staging"), str(tmp_path / "quarantine"))
    batch = inputs.topic_messages(spark, small_dir)
    writer(batch, 0)
    once = consumer.staging_state(spark, str(tmp_path / "staging")).drop("cleaned_at").collect()
    writer(batch, 0)
    assert sorted(consumer.staging_state(spark, str(tmp_path / "staging")).drop("cleaned_at").collect()) == sorted(once)


def test_micro_batching_does_not_change_staging(spark, small_dir, tmp_path):
    msgs = inputs.topic_messages(spark, small_dir)
    top = msgs.agg(F.max("offset")).first()[0]
    source = str(tmp_path / "topic")
    step = top // 4 + 1
    for lo in range(0, top + 1, step):
        msgs.filter((F.col("offset") >= lo) & (F.col("offset") < lo + step)).write.mode("append").parquet(source)
    run = tmp_path / "run"
    consumer.run_to_staging(spark, source, str(run / "staging"), str(run / "quarantine"), str(run / "checkpoint"))
    batches = spark.read.parquet(str(run / "staging")).select("batch_id").distinct().count()
    assert batches >= 4
    cols = ["keyword_slug", "job_id", "title", "skills", "last_partition", "last_offset"]
    many = sorted(tuple(r) for r in consumer.staging_state(spark, str(run / "staging")).select(*cols).collect())
    one = sorted(tuple(r) for r in plans.stream_to_staging(spark, small_dir).select(*cols).collect())
    assert many == one


def test_many_files_are_read_in_few_micro_batches(spark, tmp_path):
    source, run = str(tmp_path / "topic"), tmp_path / "run"
    # Messages made up for this test, one to a file.
    messages = spark.range(10, numPartitions=10).selectExpr(
        "cast(id as string) job_id", "cast(cast(id as string) as binary) key", "id offset").selectExpr(
        "key", "cast(to_json(struct(job_id)) as binary) value", "'postings.raw' topic", "0 partition", "offset",
        "timestamp'2026-09-01 00:00:00' timestamp")
    messages.write.parquet(source)
    consumer.run_decoding(spark, source, str(run / "decoded"), str(run / "quarantine"), str(run / "checkpoint"))
    decoded = spark.read.parquet(str(run / "decoded"))
    assert 1 < decoded.select("batch_id").distinct().count() <= 4
    assert sorted(row.job_id for row in decoded.collect()) == [str(i) for i in range(10)]
