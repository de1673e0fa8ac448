"""The star schema kept current from the raw topic.

A posting is loaded from its first message: the one of lowest offset, then lowest partition. Files of
the topic may be read in any order, so a lower offset can come in after a higher one was loaded. The
first message of every ``job_id`` is therefore kept as streaming state, a grouped ``min_by``. Each
micro-batch writes the postings whose state it touched to folders of its own (``batch_id=N``), and
readers take a posting from the last batch that wrote it. A replayed batch overwrites its folders and
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import RAW_FIELDS, cleaned_columns
from ..operators.warehouse import Warehouse
from ..sources import topic
from ..sources.sinks import StoredWarehouse
from .consumer import useful_parts

DIMENSIONS = {"dim_date": "date_id", "dim_company": "company_id", "dim_location": "location_id",
              "dim_experience": "experience_id", "dim_skill": "skill_id"}


def first_messages(messages: DataFrame) -> DataFrame:
    """Per non-blank ``job_id`` the raw posting of its first message. On a stream this is the state."""
    posting = F.struct("partition", "offset", *RAW_FIELDS[1:])
    return (topic.decoded(messages).filter(F.coalesce("job_id", F.lit("")) != "")
            .groupBy("job_id").agg(F.min_by(posting, F.struct("offset", "partition")).alias("first"))
            .select("job_id", "first.*"))


@dataclass
class WarehouseBatchWriter:
    """``foreachBatch`` handler: clean the given postings and write their rows of all seven tables."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        batch = batch.persist()
        try:
            parts = useful_parts(batch)
            postings = batch.coalesce(parts).select("partition", "offset", *cleaned_columns(now.isoformat()), F.lit(1).alias("batch_no"))
            load = Warehouse(postings, start_date=now.date().isoformat(), loaded_at=now.isoformat(), run_id=f"stream-{batch_id}")
            load.inserted = load.offered = postings
            tables = load.tables()
            positions = postings.select("job_id", "partition", "offset")
            tables["fact_job_postings"] = tables["fact_job_postings"].join(positions, "job_id")

            def write(table: tuple[str, DataFrame]) -> None:
                name, rows = table
                rows.coalesce(parts).write.mode("overwrite").parquet(f"{self.path}/{name}/batch_id={batch_id}")

            with ThreadPoolExecutor(len(tables)) as pool:  # the tables don't wait for each other
                list(pool.map(write, tables.items()))
        finally:
            batch.unpersist()


def run_to_warehouse(spark: SparkSession, source: str | dict, path: str, checkpoint: str, max_per_trigger: int | None = None,
                     base_path: str | None = None) -> None:
    """Load everything available now, micro-batch by micro-batch, then stop. The next call with the
    same folders goes on from there."""
    stream = topic.read_topic_stream(spark, source, max_per_trigger, base_path)
    (first_messages(stream).writeStream.outputMode("update").foreachBatch(WarehouseBatchWriter(path))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_streamed_warehouse(spark: SparkSession, path: str) -> StoredWarehouse:
    """The warehouse as it stands, shaped for the market reports.

    Of a posting that several batches wrote, the last one holds the first message. Its skill links
    are those that the same batch wrote.
    """
    tables = {name: spark.read.parquet(f"{path}/{name}").drop("batch_id").dropDuplicates([key]) for name, key in DIMENSIONS.items()}
    facts = spark.read.parquet(f"{path}/fact_job_postings")
    fact = facts.groupBy("posting_id").agg(F.max_by(F.struct("*"), "batch_id").alias("last")).select("last.*")
    links = spark.read.parquet(f"{path}/bridge_job_skill")
    bridge = links.join(fact.select("posting_id", "batch_id"), ["posting_id", "batch_id"], "left_semi").drop("batch_id")
    return StoredWarehouse(spark, **tables, fact=fact.drop("batch_id"), bridge=bridge)


def streamed_postings(wh: StoredWarehouse) -> DataFrame:
    """One row per loaded posting with the names behind its keys and its sorted skills."""
    skills = (wh.bridge.join(wh.dim_skill.select("skill_id", "skill_name"), "skill_id")
              .groupBy("posting_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills")))
    return (wh.fact.join(wh.dim_company.select("company_id", "company_name"), "company_id")
            .join(wh.dim_location.select("location_id", "city"), "location_id")
            .join(wh.dim_experience.select("experience_id", F.col("label").alias("experience_label"), "level"), "experience_id")
            .join(skills, "posting_id", "left")
            .select("job_id", "partition", "offset", "title", "company_name", "city", "experience_label", "level", "scraped_at",
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))
