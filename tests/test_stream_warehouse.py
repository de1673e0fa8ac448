"""The streamed warehouse and staging: late files, restarts and resent messages change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F
from jobmarket.plans import inputs
from jobmarket.plans import topic as jobs
from jobmarket.streaming import consumer, warehouse


def latest_first(messages, source):
    """Writes the topic so that high offsets lie in the files that are read first; yields after each."""
    top = messages.agg(F.max("offset")).first()[0]
    for low in (2 * top // 3, top // 3, 0):
        high = {2 * top // 3: top + 1, top // 3: 2 * top // 3, 0: top // 3}[low]
        messages.filter((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(source)
        yield


def test_small_batches_are_written_to_few_files(spark, small_dir, tmp_path):
    parts = spark.sparkContext.defaultParallelism
    batch = inputs.topic_messages(spark, small_dir).repartition(4 * parts)  # as many as a stream's shuffle may have
    consumer.StagingBatchWriter(str(tmp_path / "staging"), str(tmp_path / "quarantine"))(batch, 0)
    warehouse.WarehouseBatchWriter(str(tmp_path / "warehouse"))(warehouse.first_messages(batch).repartition(4 * parts), 0)
    for written in ("staging", "warehouse/fact_job_postings", "warehouse/bridge_job_skill"):
        assert 1 <= len(spark.read.parquet(str(tmp_path / written)).inputFiles()) <= parts
