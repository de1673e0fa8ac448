"""Jobs over the scraped postings table (``raw_postings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity
from ..operators import cleaning as C
from ..operators import merge as M
from ..operators.drift import selector_drift as _selector_drift
from ..session import run_folder
from ..sources import messages
from ..sources.sinks import append_runs, read_runs, write_state_by_slug
from .inputs import raw_postings

# Cleaning clock used when a job is run without one; pass a real clock in production.
DEFAULT_CLEANED_AT = "2027-01-01T00:00:00+00:00"


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_locations(raw_postings(spark, data_dir))


def normalize_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_experience(raw_postings(spark, data_dir))


def normalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_skills(raw_postings(spark, data_dir))


def derive_posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.derive_posting_age(raw_postings(spark, data_dir))


def clean_postings(spark: SparkSession, data_dir: str, cleaned_at: str = DEFAULT_CLEANED_AT) -> DataFrame:
    return C.clean_postings(raw_postings(spark, data_dir), cleaned_at)


def route_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = C.clean_postings(raw_postings(spark, data_dir), DEFAULT_CLEANED_AT)
    return C.route_by_keyword(cleaned).select("seq", "keyword_slug", "job_id")


def upsert_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the merged raw state, one partition per keyword slug, and returns it."""
    return write_state_by_slug(M.upsert_raw(raw_postings(spark, data_dir)), out_dir or run_folder(spark, "raw-state"))


def refresh_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.refresh_columns(raw_postings(spark, data_dir))


def selector_drift(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    return _selector_drift(raw_postings(spark, data_dir), window)


def run_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Appends one row per run to the runs table in ``out_dir`` and returns the runs."""
    path = out_dir or run_folder(spark, "runs")
    append_runs(activity.run_summary(raw_postings(spark, data_dir)), path, succeeded=True)
    return read_runs(spark, path).drop("succeeded")


def posting_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.posting_lifetime(raw_postings(spark, data_dir))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listing_churn(raw_postings(spark, data_dir))


def cross_keyword_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.cross_keyword_postings(raw_postings(spark, data_dir))


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.keyword_overlap(raw_postings(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_messages(raw_postings(spark, data_dir))


def sink_topic(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every posting as a keyed message and report messages sent per source file.

    Without a broker the topic is a folder of message files under the session's work folder;
    the counts are then read back from what was written.
    """
    raw = raw_postings(spark, data_dir)
    out = raw.select("source_file", messages.message_key("job_id").alias("key"),
                     messages.message_value("source_file").alias("value"))
    if bootstrap_servers:
        messages.publish(out.drop("source_file"), messages.RAW_TOPIC, bootstrap_servers=bootstrap_servers)
        written = out
    else:
        path = run_folder(spark, "topic")
        messages.publish(out, messages.RAW_TOPIC, path=path)
        written = spark.read.parquet(path)
    return written.groupBy("source_file").agg(F.count(F.lit(1)).alias("sent"))


def posting_survival(spark: SparkSession, data_dir: str, grace: int = 7) -> DataFrame:
    """How long postings stay listed per keyword, allowing for those that still are."""
    from ..operators.trends import posting_survival as run
    return run(raw_postings(spark, data_dir), grace)
