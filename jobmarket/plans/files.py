"""Jobs over the crawler's and consumer's JSON envelope files (``envelope_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators.cleaning import CLEANED_FIELDS, cleaned_columns, route_by_keyword
from ..operators.merge import staging_rows
from ..operators.warehouse import Warehouse
from ..sources import envelopes as E
from ..session import run_folder, stored
from ..sources import messages
from ..sources.sinks import write_state_by_slug, write_warehouse_batches
from .inputs import envelope_files
from .postings import DEFAULT_CLEANED_AT


def scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.scan_raw(envelope_files(spark, data_dir))


def scan_raw_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``scan_raw``: raw files whose content does not parse."""
    return E.unreadable(envelope_files(spark, data_dir), "raw")


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.scan_staging(envelope_files(spark, data_dir))


def scan_staging_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of ``scan_staging``: staging files that are empty or do not parse."""
    return E.unreadable(envelope_files(spark, data_dir), "staging")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.field_completeness(envelope_files(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_ids(envelope_files(spark, data_dir))


def empty_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.empty_skills(envelope_files(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_values(envelope_files(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_report(envelope_files(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the violations table and returns it. ``operators.quality.enforce_quality_gate``
    also stops the run that has any."""
    path = out_dir or run_folder(spark, "violations")
    Q.quality_gate(envelope_files(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def published_messages(files: DataFrame) -> DataFrame:
    """One keyed message per job of each readable raw file, in file_name then position order."""
    jobs = E.scan_raw(files)
    value = F.to_json(F.struct(*[F.col(c) for c in messages.MESSAGE_FIELDS],
                               F.regexp_extract("file_name", r"([^/]*)$", 1).alias("_source_file"),
                               F.lit("raw").alias("_pipeline_stage")),
                      {"ignoreNullFields": "false"}).cast("binary")
    return jobs.select("file_name", "position", F.lit(messages.RAW_TOPIC).alias("topic"),
                       messages.message_key("job_id").alias("key"), value.alias("value"))


def publish_raw_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes every job of the readable raw files (message files in ``out_dir``) and returns
    the messages. ``scan_raw_corrupt`` lists the files that can't be read."""
    path = out_dir or run_folder(spark, "topic")
    messages.publish(published_messages(envelope_files(spark, data_dir)).drop("topic"), messages.RAW_TOPIC, path=path)
    return spark.read.parquet(path).select("file_name", "position", "topic", "key", "value").orderBy("file_name", "position")


def arrival_ranks(jobs: DataFrame, *within: str) -> DataFrame:
    """Adds ``arrival``, the 1-based rank over all jobs in (file_name, position) order, counted anew
    for each value of the columns ``within``, which every file has one of.

    The rank is the file's offset (jobs in earlier files) plus the position, so only the
    per-file counts (one row per file) go through a window, never the jobs themselves.
    """
    per_file = jobs.groupBy("file_name", *within).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*within).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return (jobs.join(offsets, "file_name")
            .withColumn("arrival", (F.col("offset") + F.col("position") + 1).cast("long")).drop("offset"))


def backfill_raw_to_staging(spark: SparkSession, data_dir: str, cleaned_at: str = DEFAULT_CLEANED_AT,
                            out_dir: str | None = None) -> DataFrame:
    """Clean the jobs of raw files and merge them into staging without a broker: the last
    arrival per (slug, job_id) wins, ``first_pos`` is the arrival rank of the first."""
    jobs = arrival_ranks(E.scan_raw(envelope_files(spark, data_dir)))
    cleaned = route_by_keyword(jobs.select("arrival", *cleaned_columns(cleaned_at)))
    fields = [c for c in CLEANED_FIELDS if c != "job_id"]
    state = (cleaned.groupBy("keyword_slug", "job_id")
             .agg(F.max_by(F.struct(*fields), "arrival").alias("last"), F.min("arrival").alias("first_pos"))
             .select("keyword_slug", "job_id", *[F.col("last")[c].alias(c) for c in fields], "first_pos"))
    return write_state_by_slug(state, out_dir or run_folder(spark, "staging-state"))


def staging_file_warehouse(files: DataFrame) -> Warehouse:
    """The warehouse that staging files load into, one batch per file, in file_name order.

    Of an id that a file lists twice the first job is inserted. Both feed the dimensions, like every
    job with an id.
    """
    jobs = E.jobs(files, "staging").select("file_name", F.col("position").cast("long").alias("seq"), messages.string_member(F.col("job"), "job_id").alias("job_id"),
                                           *E.staging_job_columns(F.col("job")))
    number = F.row_number().over(Window.orderBy("file_name"))  # over one row per file
    batches = files.filter("stage = 'staging'").select("file_name").distinct().select("file_name", number.alias("batch_no"))
    jobs = stored(jobs.join(batches, "file_name").withColumnRenamed("file_name", "keyword_slug"), "staging-file-jobs")
    firsts = (jobs.groupBy("keyword_slug", "job_id").agg(F.min_by(F.struct("batch_no", "seq", *E.STAGING_FIELDS), "seq").alias("first"))
              .select("keyword_slug", "job_id", "first.*"))
    loaded = Warehouse(firsts).prepared()
    loaded.offered = staging_rows(jobs)
    return loaded


def load_staging_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict load of staging files into the warehouse in ``out_dir``, in file_name order: per
    file, postings inserted (first time their id is offered) and jobs skipped; unreadable files
    or files without a jobs list load nothing and report ``error``. A file becomes visible only
    when all its tables are written."""
    files = envelope_files(spark, data_dir)
    write_warehouse_batches(staging_file_warehouse(files), out_dir or run_folder(spark, "warehouse"))
    parsed = E.parsed(files, "staging")
    status = parsed.select("file_name", (F.col("doc").isNull() | F.col("jobs").isNull()).alias("error"))
    jobs = E.jobs(files, "staging").select("file_name", "position", messages.string_member(F.col("job"), "job_id").alias("job_id"))
    firsts = (jobs.filter(F.coalesce("job_id", F.lit("")) != "")
              .groupBy("job_id").agg(F.min(F.struct("file_name", "position")).alias("f"))
              .groupBy(F.col("f.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("inserted")))
    totals = jobs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    return (status.join(totals, "file_name", "left").join(firsts, "file_name", "left")
            .select("file_name", F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                    (F.coalesce("n", F.lit(0)) - F.coalesce("inserted", F.lit(0))).cast("long").alias("skipped"),
                    "error")
            .orderBy("file_name"))


def publish_files(files: DataFrame, bootstrap_servers: str | None = None, path: str | None = None):
    """Publish every job of the readable raw files as keyed messages (Kafka, or message
    files at ``path``) and return (published count, unreadable files). A file that is empty,
    truncated or lacks jobs publishes nothing and is reported; a failed send fails the job."""
    out = published_messages(files)
    messages.publish(out.select("key", "value"), messages.RAW_TOPIC, bootstrap_servers=bootstrap_servers, path=path)
    parsed = E.parsed(files, "raw")
    unreadable = parsed.filter(F.col("doc").isNull() | F.col("jobs").isNull()).select("file_name")
    return out.count(), unreadable
