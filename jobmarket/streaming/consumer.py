"""Structured Streaming consumers of the raw topic.

Staging is kept as an append-only log with one folder per micro-batch (``batch_id=N``).
Each micro-batch is written with ``overwrite`` to its own folder, so a micro-batch that is
replayed after a failure (written but not yet committed to the checkpoint) rewrites the
same rows. Spark records a micro-batch in the checkpoint only after ``foreachBatch``
returns, so progress is recorded after the staging write. The staging state is the row of
highest offset per key over the log. A key's messages share one topic partition, so the order
in which files of the topic are read, and how they are cut into micro-batches, doesn't matter.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import skills as clean_skills
from ..operators.cleaning import CLEANED_FIELDS, cleaned_columns, route_by_keyword
from ..sources import topic
from ..sources.messages import raw_posting_columns

_FIELDS = [c for c in CLEANED_FIELDS if c != "job_id"]
ROWS_PER_TASK = 100_000


def _clock() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def useful_parts(batch: DataFrame) -> int:
    """Into how many parts a persisted micro-batch is best joined before it is written.

    A stream's shuffles have a fixed number of parts, however few rows come in, and each would become a
    file in every table. Counting works the batch out, in all its parts, before they are joined.
    """
    return max(batch.sparkSession.sparkContext.defaultParallelism, math.ceil(batch.count() / ROWS_PER_TASK))


def read_messages(messages: DataFrame, cleaned_at: str) -> DataFrame:
    """Every message with ``reason`` (NULL when it decodes) and its posting's cleaned fields."""
    position = ["partition", "offset", "timestamp"]
    read = topic.with_reason(messages).select(*position, topic.key_text().alias("key"), "reason", *raw_posting_columns(F.col("doc")))
    return read.select(*position, "key", "reason", *cleaned_columns(cleaned_at))


def staged_rows(read: DataFrame) -> DataFrame:
    """The rows of ``read_messages`` that go to the staging log, routed."""
    return route_by_keyword(read.filter("reason is null").drop("timestamp", "key", "reason"))


def staged_messages(messages: DataFrame, cleaned_at: str) -> DataFrame:
    """Decoded messages cleaned and routed: rows for the staging log."""
    return staged_rows(read_messages(messages, cleaned_at))


@dataclass
class StagingBatchWriter:
    """``foreachBatch`` handler: clean, route and append one micro-batch to the staging log,
    and set its undecodable messages aside in the quarantine table.

    Messages are read and cleaned once, by all tasks. Only the results are joined into few files.
    """

    staging_path: str
    quarantine_path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        read = read_messages(batch, _clock()).persist()
        try:
            rows = read.coalesce(useful_parts(read))
            staged_rows(rows).write.mode("overwrite").parquet(f"{self.staging_path}/batch_id={batch_id}")
            bad = rows.filter("reason is not null").select("partition", "offset", "timestamp", "key", "reason")
            bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        finally:
            read.unpersist()


def staging_state(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging state over the log: per (slug, job_id) the last-arriving message's fields."""
    log = spark.read.parquet(staging_path)
    order = F.struct("offset", "partition")
    return (log.groupBy("keyword_slug", "job_id")
            .agg(F.max_by(F.struct(*_FIELDS, "partition", "offset"), order).alias("w"))
            .select("keyword_slug", "job_id", *[F.col("w")[c].alias(c) for c in _FIELDS],
                    F.col("w.partition").alias("last_partition"), F.col("w.offset").alias("last_offset")))


def run_to_staging(spark: SparkSession, source: str | dict, staging_path: str, quarantine_path: str,
                   checkpoint: str, max_per_trigger: int | None = 50, base_path: str | None = None) -> None:
    """Consume everything available now, micro-batch by micro-batch, then stop; the last
    partial micro-batch is flushed like any other."""
    stream = topic.read_topic_stream(spark, source, max_per_trigger, base_path)
    query = (stream.writeStream.foreachBatch(StagingBatchWriter(staging_path, quarantine_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_decoding(spark: SparkSession, source: str | dict, decoded_path: str, quarantine_path: str, checkpoint: str,
                 base_path: str | None = None) -> None:
    """Append decoded messages to one table and undecodable ones, with their reason, to another."""
    def write(batch: DataFrame, batch_id: int) -> None:
        topic.decoded(batch).write.mode("overwrite").parquet(f"{decoded_path}/batch_id={batch_id}")
        topic.quarantined(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    stream = topic.read_topic_stream(spark, source, base_path=base_path)
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def run_quarantine(spark: SparkSession, source: str | dict, quarantine_path: str, checkpoint: str,
                   base_path: str | None = None) -> None:
    """Append undecodable messages, with their reason, per micro-batch; never stops on them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        topic.quarantined(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    stream = topic.read_topic_stream(spark, source, base_path=base_path)
    (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def skill_counts_stream(messages: DataFrame) -> DataFrame:
    """Running count of messages per cleaned skill (each skill once per message), with the
    latest message time; the counts live in the checkpointed state store."""
    d = topic.decoded(messages)
    return (d.select("timestamp", F.explode(clean_skills("skills")).alias("skill"))
            .groupBy("skill").agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_timestamp")))


def run_skill_counts(spark: SparkSession, source: str | dict, out_path: str, checkpoint: str,
                     base_path: str | None = None) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.coalesce(useful_parts(batch)).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    counts = skill_counts_stream(topic.read_topic_stream(spark, source, base_path=base_path))
    (counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def latest_skill_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Final counts: the last update written for each skill."""
    log = spark.read.parquet(out_path)
    return (log.groupBy("skill").agg(F.max_by(F.struct("messages", "last_timestamp"), "batch_id").alias("w"))
            .select("skill", F.col("w.messages").cast("long").alias("messages"), "w.last_timestamp"))
