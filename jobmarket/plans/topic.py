"""Jobs over the raw topic (``topic_messages``): decoding, audits and the stream consumers.

Streaming jobs read the topic with the file source, run until everything available is
consumed (``availableNow``), and return the resulting table read back from their output.
Their working folders (checkpoint, staging log, quarantine) are made under the session's
work folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import iso_instant
from ..session import path_exists, run_folder
from ..sources import topic as T
from ..streaming import consumer as S
from ..streaming import gaps as G
from ..streaming import warehouse as W
from .inputs import topic_messages

STAGING_COLUMNS = ["keyword_slug", "job_id", "url", "keyword", "title", "company", "job_type", "location_raw",
                   "location_city", "skills", "skills_count", "experience_label", "experience_min",
                   "experience_max", "days_ago", "posted_date_raw", "scraped_at", "cleaned_at",
                   "last_partition", "last_offset"]


def topic_source(data_dir: str) -> tuple[str, str]:
    """(glob, base folder) that let the file stream source read the topic table in place."""
    base = data_dir.rstrip("/")
    return f"{base}/topic_messages.parque[t]", base


def scan_topic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the topic from its start into a table of decoded messages, which is returned, and
    a quarantine table beside it. With the same ``out_dir`` only new messages are read."""
    run = out_dir or run_folder(spark, "scan-topic")
    source, base = topic_source(data_dir)
    S.run_decoding(spark, source, f"{run}/decoded", f"{run}/quarantine", f"{run}/checkpoint", base_path=base)
    return spark.read.parquet(f"{run}/decoded").drop("batch_id")


def scan_topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``scan_topic``: messages that do not decode, with the reason."""
    return T.quarantined(topic_messages(spark, data_dir))


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file on the topic: messages, distinct values, resends and distinct keys."""
    m = T.with_reason(topic_messages(spark, data_dir)).filter(F.col("reason").isNull())
    src = F.try_variant_get("doc", "$._source_file", "string").alias("_source_file")
    return (m.select(src, F.unhex(F.sha2("value", 256)).alias("digest"), "key").groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("digest").alias("distinct_values"),
                 F.count_distinct("key").alias("ids"))
            .select("_source_file", "messages", "distinct_values",
                    (F.col("messages") - F.col("distinct_values")).alias("resends"), "ids"))


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of the delay from scrape to topic, per keyword.

    ``percentile_approx`` keeps a bounded summary per keyword (rank error about n/accuracy),
    so a keyword holding most messages costs no more memory than a small one.
    """
    d = T.decoded(topic_messages(spark, data_dir))
    scraped = iso_instant("scraped_at")
    lag = ((F.unix_micros("timestamp") - F.unix_micros(scraped)) / 1e6).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (d.filter(scraped.isNotNull()).select("keyword", lag).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("keyword", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def stream_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into staging (micro-batches, final flush) and return the state."""
    run = run_folder(spark, "stream-to-staging")
    source, base = topic_source(data_dir)
    S.run_to_staging(spark, source, f"{run}/staging", f"{run}/quarantine", f"{run}/checkpoint", base_path=base)
    return S.staging_state(spark, f"{run}/staging").select(*STAGING_COLUMNS)


def stream_to_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads each new posting into the star schema as its first message arrives, sets undecodable
    messages aside, and returns the loaded postings. With the same ``out_dir`` it goes on where it stopped."""
    run = out_dir or run_folder(spark, "stream-to-warehouse")
    source, base = topic_source(data_dir)
    W.run_to_warehouse(spark, source, f"{run}/warehouse", f"{run}/checkpoint", base_path=base)
    S.run_quarantine(spark, source, f"{run}/quarantine", f"{run}/quarantine-checkpoint", base_path=base)
    return W.streamed_postings(W.read_streamed_warehouse(spark, f"{run}/warehouse"))


def stream_crawl_gaps(spark: SparkSession, data_dir: str, max_gap: str = "36 hours", out_dir: str | None = None) -> DataFrame:
    """Per keyword every stretch longer than ``max_gap`` without a scraped posting; late messages correct it."""
    run = out_dir or run_folder(spark, "crawl-gaps")
    source, base = topic_source(data_dir)
    G.run_crawl_sessions(spark, source, f"{run}/sessions", f"{run}/checkpoint", max_gap, base_path=base)
    return G.crawl_gaps(spark, f"{run}/sessions", max_gap)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "quarantine")
    source, base = topic_source(data_dir)
    S.run_quarantine(spark, source, f"{run}/quarantine", f"{run}/checkpoint", base_path=base)
    return spark.read.parquet(f"{run}/quarantine").drop("batch_id")


def stream_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "skill-counts")
    source, base = topic_source(data_dir)
    S.run_skill_counts(spark, source, f"{run}/counts", f"{run}/checkpoint", base_path=base)
    return S.latest_skill_counts(spark, f"{run}/counts")


def drain(spark: SparkSession, messages: DataFrame, run: str, max_messages: int | None = None) -> DataFrame:
    """Consume the backlog once: the messages present now, after the recorded position, in
    (timestamp, partition, offset) order, up to ``max_messages``; then record the position.

    Timestamps never decrease within a partition, so the consumed messages of each partition
    form an offset prefix and the position is one offset per partition.
    """
    progress = f"{run}/progress"
    if path_exists(spark, progress):
        done = spark.read.parquet(progress).groupBy("partition").agg(F.max("consumed").alias("consumed"))
        backlog = (messages.join(done, "partition", "left")
                   .filter(F.col("consumed").isNull() | (F.col("offset") > F.col("consumed"))).drop("consumed"))
    else:
        backlog = messages
    batch = backlog if max_messages is None else backlog.orderBy("timestamp", "partition", "offset").limit(max_messages)
    batch = batch.checkpoint()
    # Only a drain that recorded its position counts, so one that failed before is written again.
    batch_id = spark.read.parquet(progress).agg(F.max("batch_id")).first()[0] + 1 if path_exists(spark, progress) else 0
    S.StagingBatchWriter(f"{run}/staging", f"{run}/quarantine")(batch, batch_id)
    (batch.groupBy("partition").agg(F.max("offset").alias("consumed")).withColumn("batch_id", F.lit(batch_id))
     .write.mode("append").parquet(progress))
    read = batch.count()
    quarantined = spark.read.parquet(f"{run}/quarantine").filter(F.col("batch_id") == batch_id).count()
    staged = S.staging_state(spark, f"{run}/staging").count()
    remaining = backlog.count() - read
    return spark.createDataFrame(
        [(read, read - quarantined, quarantined, staged, "max" if remaining > 0 else "idle")],
        "messages_read bigint, decoded bigint, quarantined bigint, staged_rows bigint, stopped_by string")


def stream_drain(spark: SparkSession, data_dir: str, max_messages: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Drains the topic. With the same ``state_dir`` the next drain starts after the last one."""
    return drain(spark, topic_messages(spark, data_dir), state_dir or run_folder(spark, "drain"), max_messages)


def stream_resume(spark: SparkSession, data_dir: str, cut=None) -> DataFrame:
    """Consume the topic in two runs split at ``cut`` (default: the median message time),
    restarting the second run from the first run's checkpoint."""
    messages = topic_messages(spark, data_dir)
    if cut is None:
        cut = messages.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    run = run_folder(spark, "resume")
    source = f"{run}/topic"
    paths = (f"{run}/staging", f"{run}/quarantine", f"{run}/checkpoint")
    messages.filter(F.col("timestamp") < F.lit(cut)).write.parquet(source)
    S.run_to_staging(spark, source, *paths)
    messages.filter(~(F.col("timestamp") < F.lit(cut))).write.mode("append").parquet(source)
    S.run_to_staging(spark, source, *paths)
    return (S.staging_state(spark, paths[0])
            .select("keyword_slug", "job_id", "title", "company", "location_city", "skills", "experience_label",
                    "days_ago", "scraped_at", "last_partition", "last_offset"))
