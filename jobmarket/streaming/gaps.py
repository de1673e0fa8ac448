"""Stalled crawls: stretches of time in which a keyword had no scraped posting.

The times of a keyword that lie close together make one session. Spark keeps the sessions as streaming
state and merges two of them when a late message fills the gap between. Each micro-batch writes all
sessions anew, so a gap that was reported disappears once it is filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import iso_instant
from ..sources import topic


def crawl_sessions(messages: DataFrame, max_gap: str) -> DataFrame:
    """``keyword, first_seen, last_seen``: times at which a keyword was crawled without a longer gap."""
    seen = topic.decoded(messages).select("keyword", iso_instant("scraped_at").alias("seen")).filter("keyword is not null and seen is not null")
    return (seen.groupBy("keyword", F.session_window("seen", max_gap).alias("session"))
            .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")).drop("session"))


def run_crawl_sessions(spark: SparkSession, source: str | dict, path: str, checkpoint: str, max_gap: str, base_path: str | None = None) -> None:
    """Read everything available now; the next call with the same folders goes on from there."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    stream = topic.read_topic_stream(spark, source, base_path=base_path)
    (crawl_sessions(stream, max_gap).writeStream.outputMode("complete").foreachBatch(write)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def crawl_gaps(spark: SparkSession, path: str, max_gap: str) -> DataFrame:
    """The gaps between a keyword's sessions, and the one that is still open if it fell behind the others."""
    log = spark.read.parquet(path)
    sessions = log.filter(F.col("batch_id") == log.agg(F.max("batch_id")).scalar())
    following = F.lead("first_seen").over(Window.partitionBy("keyword").orderBy("first_seen"))
    until = F.coalesce("next_seen", sessions.agg(F.max("last_seen")).scalar())
    return (sessions.withColumn("next_seen", following)
            .filter(until > F.col("last_seen") + F.expr(f"INTERVAL '{max_gap}'"))
            .select("keyword", "last_seen", "next_seen", ((F.unix_micros(until) - F.unix_micros("last_seen")) / 3.6e9).alias("hours")))
