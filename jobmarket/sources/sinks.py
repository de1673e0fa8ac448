"""Writers: staging envelopes per keyword slug and the star-schema warehouse."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators.cleaning import CLEANED_FIELDS
from ..operators.merge import staging_rows, upsert_staging
from ..operators.warehouse import UNIQUE, Warehouse
from ..session import path_exists

# -- staging envelopes ----------------------------------------------------------------------


def envelope_summary(log: DataFrame) -> DataFrame:
    """Per keyword slug: its latest keyword, totals and the counters of its last batch, and
    its job_ids in first-arrival order (the order of the written file)."""
    rows = staging_rows(log)
    order = F.struct("batch_no", "seq")
    state = upsert_staging(log)
    per_slug = rows.groupBy("keyword_slug").agg(F.max_by("keyword", order).alias("keyword"),
                                                F.max("batch_no").alias("last_batch"))
    last_rows = (rows.join(per_slug.select("keyword_slug", "last_batch"), "keyword_slug")
                 .filter(F.col("batch_no") == F.col("last_batch"))
                 .groupBy("keyword_slug").agg(F.count(F.lit(1)).alias("last_rows")))
    counts = (state.join(per_slug.select("keyword_slug", "last_batch"), "keyword_slug")
              .groupBy("keyword_slug")
              .agg(F.count(F.lit(1)).alias("total_jobs"),
                   F.count_if(F.col("first_batch_no") == F.col("last_batch")).alias("appended_count"),
                   F.sort_array(F.collect_list(F.struct("first_batch_no", "first_seq", "job_id"))).alias("ids")))
    return (per_slug.join(counts, "keyword_slug").join(last_rows, "keyword_slug")
            .select("keyword_slug", "keyword", F.col("total_jobs").cast("long"),
                    F.col("appended_count").cast("long"),
                    (F.col("last_rows") - F.col("appended_count")).cast("long").alias("updated_count"),
                    F.lit("cleaned").alias("stage"), F.transform("ids", lambda x: x["job_id"]).alias("job_ids")))


def write_envelopes(log: DataFrame, path: str, last_updated: str) -> None:
    """Write one UTF-8 JSON envelope ``{metadata, jobs}`` per keyword slug into a new folder
    ``path`` (an existing folder is refused, never replaced).

    Each file is assembled from lines: the metadata header, one line per job in first-arrival
    order, and the closing brackets. Lines are streamed through a sort within one task per
    slug, so no slug's jobs are ever collected into one row or the driver.
    """
    state = upsert_staging(log)
    summary = envelope_summary(log).drop("job_ids")
    meta = F.struct(F.col("keyword"), F.col("total_jobs"), F.lit(last_updated).alias("last_updated"),
                    F.col("appended_count"), F.col("updated_count"), F.col("stage"))
    header = summary.select("keyword_slug", F.lit(0).alias("part"), F.lit(0).cast("long").alias("b"),
                            F.lit(0).cast("long").alias("s"),
                            F.concat(F.lit('{"metadata": '), F.to_json(meta), F.lit(', "jobs": [')).alias("line"))
    firsts = state.groupBy("keyword_slug").agg(F.min(F.struct("first_batch_no", "first_seq")).alias("f"))
    job = F.to_json(F.struct(*[F.col(c) for c in CLEANED_FIELDS]), {"ignoreNullFields": "false"})
    jobs = (state.join(firsts, "keyword_slug")
            .select("keyword_slug", F.lit(1).alias("part"), F.col("first_batch_no").cast("long").alias("b"),
                    F.col("first_seq").cast("long").alias("s"),
                    F.concat(F.when((F.col("f.first_batch_no") == F.col("first_batch_no"))
                                    & (F.col("f.first_seq") == F.col("first_seq")), F.lit("")).otherwise(F.lit(",")),
                             job).alias("line")))
    footer = summary.select("keyword_slug", F.lit(2).alias("part"), F.lit(0).cast("long").alias("b"),
                            F.lit(0).cast("long").alias("s"), F.lit("]}").alias("line"))
    (header.unionByName(jobs).unionByName(footer)
     .repartition("keyword_slug").sortWithinPartitions("keyword_slug", "part", "b", "s")
     .select("keyword_slug", "line").write.mode("errorifexists").partitionBy("keyword_slug").text(path))


# -- warehouse ------------------------------------------------------------------------------

TABLE_KEYS = {name: cols for name, cols in UNIQUE.items()}
VIEWS = {"vw_top_skills": A.top_skills, "vw_jobs_by_city": A.jobs_by_city,
         "vw_jobs_by_experience": A.jobs_by_experience, "vw_top_companies": A.top_companies,
         "vw_daily_trend": A.daily_trend}


@dataclass
class StoredWarehouse:
    """The committed contents of a written warehouse, shaped like ``Warehouse`` for reports."""

    spark: SparkSession
    dim_date: DataFrame
    dim_company: DataFrame
    dim_location: DataFrame
    dim_experience: DataFrame
    dim_skill: DataFrame
    fact: DataFrame
    bridge: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_date": self.dim_date, "dim_company": self.dim_company, "dim_location": self.dim_location,
                "dim_experience": self.dim_experience, "dim_skill": self.dim_skill,
                "fact_job_postings": self.fact, "bridge_job_skill": self.bridge}


def _committed(spark: SparkSession, path: str, table: str) -> DataFrame:
    loads = spark.read.parquet(f"{path}/_loads")
    # The commit table holds one row per load, so broadcasting it is size-safe.
    return spark.read.parquet(f"{path}/{table}").join(F.broadcast(loads.select("load_id")), "load_id", "left_semi")


def write_warehouse(wh: Warehouse, path: str, load_id: str) -> None:
    """Create missing tables, append this load's new rows, then commit the load.

    Rows go to ``<table>/load_id=<id>``; a retried load overwrites only its own folders. New
    rows are those whose natural key is not in another committed load (anti join), so a retry
    of the same load rewrites the same rows. The load becomes
    visible to readers only when its row is appended to ``_loads``, after every table.
    """
    spark = wh.spark
    tables = wh.tables()
    if not path_exists(spark, f"{path}/_loads"):
        spark.createDataFrame([], "load_id string").write.mode("append").parquet(f"{path}/_loads")
    for name, df in tables.items():
        if path_exists(spark, f"{path}/{name}"):
            others = _committed(spark, path, name).filter(F.col("load_id") != load_id).drop("load_id")
            new = df.join(others, TABLE_KEYS[name], "left_anti")
        else:
            new = df
        new.write.mode("overwrite").parquet(f"{path}/{name}/load_id={load_id}")
    committed = spark.read.parquet(f"{path}/_loads").filter(F.col("load_id") == load_id).limit(1).count()
    if not committed:
        spark.createDataFrame([(load_id,)], "load_id string").write.mode("append").parquet(f"{path}/_loads")


def read_warehouse(spark: SparkSession, path: str) -> StoredWarehouse:
    t = {name: _committed(spark, path, name).drop("load_id")
         for name in ("dim_date", "dim_company", "dim_location", "dim_experience", "dim_skill",
                      "fact_job_postings", "bridge_job_skill")}
    return StoredWarehouse(spark, t["dim_date"], t["dim_company"], t["dim_location"], t["dim_experience"],
                           t["dim_skill"], t["fact_job_postings"], t["bridge_job_skill"])


def register_views(stored: StoredWarehouse) -> dict[str, DataFrame]:
    """Register the seven tables and five report views as temporary views."""
    objects = stored.tables()
    for name, df in objects.items():
        df.createOrReplaceTempView(name)
    views = {name: fn(stored) for name, fn in VIEWS.items()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return {**objects, **views}


# -- state tables and run log ---------------------------------------------------------------


def write_staging_batch(rows: DataFrame, path: str, batch_no: int) -> None:
    """Write one batch of cleaned rows as its own partition ``batch_no=<n>`` of the staging
    log; a retry of the batch rewrites only that partition."""
    rows.drop("batch_no").write.mode("overwrite").parquet(f"{path}/batch_no={batch_no}")


def write_partitions(rows: DataFrame, path: str, partition: str, *spread: str) -> None:
    """Write rows into one partition per value of ``partition``; partitions that get rows are replaced,
    the others stay. With ``spread`` several tasks share a partition, by the values of these columns."""
    (rows.repartition(partition, *spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def write_state_by_slug(state: DataFrame, path: str) -> DataFrame:
    """Write a merged state (raw or staging) into a new folder with one partition per keyword
    slug, and read it back. The slug also stays an ordinary column, because a folder's name
    would turn ``''`` into NULL and ``2024`` into a number."""
    state.withColumn("slug", F.col("keyword_slug")).write.mode("errorifexists").partitionBy("slug").parquet(path)
    return state.sparkSession.read.schema(state.schema).parquet(path).select(*state.columns)


def write_raw_envelopes(state: DataFrame, path: str, last_updated: str | Column, source: str = "jobs.example.com",
                        runs: Sequence[str] = ()) -> None:
    """Write the raw state as one JSON envelope per keyword slug with totals and merge
    counters (jobs in first-arrival order, by ``first_seen_at``). If the rows hold the states of several
    runs, told apart by the columns ``runs``, each run gets files of its own."""
    file = [*runs, "keyword_slug"]
    fields = ["job_id", "title", "company", "location", "job_type", "experience", "skills", "posted_date", "url",
              "scraped_at", "keyword"]
    summary = state.groupBy(*file).agg(
        F.max_by("keyword", "first_seen_at").alias("keyword"), F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("versions") == 1).alias("appended_count"),
        F.sum(F.col("versions") - 1).alias("updated_count"), F.min("first_seen_at").alias("first"))
    meta = F.struct("keyword", "total_jobs", F.lit(last_updated).alias("last_updated"),
                    F.col("updated_count").cast("long").alias("updated_count"),
                    F.col("appended_count").cast("long").alias("appended_count"), F.lit(source).alias("source"))
    header = summary.select(*file, F.lit(0).alias("part"), F.lit("").alias("k1"), F.lit("").alias("k2"),
                            F.concat(F.lit('{"metadata": '), F.to_json(meta), F.lit(', "jobs": [')).alias("line"))
    job = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    first_key = F.struct("first_seen_at", "job_id")
    firsts = state.groupBy(*file).agg(F.min(first_key).alias("f"))
    jobs = (state.join(firsts, file)
            .select(*file, F.lit(1).alias("part"), F.col("first_seen_at").alias("k1"),
                    F.coalesce("job_id", F.lit("")).alias("k2"),
                    F.concat(F.when(first_key == F.col("f"), F.lit("")).otherwise(F.lit(",")), job).alias("line")))
    footer = summary.select(*file, F.lit(2).alias("part"), F.lit("").alias("k1"), F.lit("").alias("k2"),
                            F.lit("]}").alias("line"))
    (header.unionByName(jobs).unionByName(footer)
     .repartition(*file).sortWithinPartitions(*file, "part", "k1", "k2")
     .select(*file, "line").write.mode("errorifexists").partitionBy(*file).text(path))


def append_runs(summary: DataFrame, path: str, succeeded: bool | Column) -> None:
    """Append run summary rows to the runs table, also after a failed run."""
    (summary.withColumn("succeeded", F.lit(succeeded)).withColumn("recorded_at", F.current_timestamp())
     .write.mode("append").parquet(path))


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs table with the last recorded row of each run date; a retried run has several."""
    runs = spark.read.parquet(path)
    return runs.groupBy("run_date").agg(F.max_by(F.struct(*runs.columns), "recorded_at").alias("last")).select("last.*").drop("recorded_at")


# -- batch-by-batch warehouse --------------------------------------------------------------

ROWS_PER_FILE = 1_000_000
LEAST_TASKS = 64  # for many small batches
MOST_TASKS = 10_000
BATCHED_TABLES = ("dim_date", "dim_company", "dim_location", "dim_experience", "dim_skill",
                  "fact_job_postings", "bridge_job_skill")


def _batched(wh: Warehouse) -> dict[str, DataFrame]:
    """Each table with ``batch_no``: the batch whose load first wrote the row."""
    return {"dim_date": wh.dim_date, "dim_company": wh.dim_company, "dim_location": wh.dim_location,
            "dim_experience": wh.dim_experience, "dim_skill": wh.dim_skill, "fact_job_postings": wh.fact,
            "bridge_job_skill": wh.bridge}


def _write_batched(tables: dict[str, DataFrame], path: str, batches: int, postings: int) -> None:
    """Write the partitions of some batches. A batch's rows meet in one task, those of a large batch in several;
    then few files are written. Many small batches share a task."""
    slices = math.ceil(postings / batches / ROWS_PER_FILE) or 1
    slice_of = F.pmod(F.monotonically_increasing_id(), F.lit(slices))
    tasks = min(batches * slices, max(LEAST_TASKS, math.ceil(postings / ROWS_PER_FILE) * 2), MOST_TASKS)

    def write(table: tuple[str, DataFrame]) -> None:
        name, rows = table
        (rows.withColumn("_slice", slice_of).repartition(tasks, "batch_no", "_slice").drop("_slice")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_no").parquet(f"{path}/{name}"))

    with ThreadPoolExecutor(len(BATCHED_TABLES)) as pool:  # the tables don't wait for each other
        list(pool.map(write, tables.items()))


def write_warehouse_batches(wh: Warehouse, path: str) -> list[int]:
    """Write the batches of the staging log that are not yet committed, and commit them.

    Every table is partitioned by ``batch_no``; a batch's partitions are written with dynamic
    overwrite, so a retried batch rewrites only its own partitions. A batch becomes visible
    to ``read_warehouse_batches`` only when its row is appended to ``_batches`` after all
    seven tables are written. Committed batches are skipped, so loading again inserts nothing.
    Returns the batches committed by this call.
    """
    spark = wh.spark
    commits = f"{path}/_batches"
    if path_exists(spark, commits):
        done = spark.read.parquet(commits).select("batch_no")
    else:
        done = spark.createDataFrame([], "batch_no int")
    # One row per batch: bounded by the number of runs, so broadcasting it is size-safe.
    done = F.broadcast(done)
    pending = [r["batch_no"] for r in staging_rows(wh.log).select("batch_no").distinct()
               .join(done, "batch_no", "left_anti").orderBy("batch_no").collect()]
    if not pending:
        return []
    written = [*pending, 0]  # the seeds are batch 0
    _write_batched({name: df.filter(F.col("batch_no").isin(written if name == "dim_experience" else pending)) for name, df in _batched(wh).items()},
                   path, len(pending), wh.inserted.count())
    spark.createDataFrame([(b,) for b in pending], "batch_no int").write.mode("append").parquet(commits)
    return pending


def read_warehouse_batches(spark: SparkSession, path: str, before: int | None = None) -> StoredWarehouse:
    """The committed batches of a batch-partitioned warehouse (seeds are batch 0); with
    ``before``, only the committed batches numbered below it."""
    done = spark.read.parquet(f"{path}/_batches").select("batch_no").union(spark.range(1).select(F.lit(0).alias("batch_no")))
    if before is not None:
        done = done.filter(F.col("batch_no") < before)
    t = {name: spark.read.parquet(f"{path}/{name}").join(F.broadcast(done), "batch_no", "left_semi").drop("batch_no")
         for name in BATCHED_TABLES}
    return StoredWarehouse(spark, t["dim_date"], t["dim_company"], t["dim_location"], t["dim_experience"],
                           t["dim_skill"], t["fact_job_postings"], t["bridge_job_skill"])


def write_batch_load(load, path: str, batches: Sequence[int] = ()) -> None:
    """Append one ``BatchLoad`` to a batch-partitioned warehouse and commit its batches (by default the one it names).

    Dimension rows whose natural key is already committed are dropped (anti join on the key);
    fact and bridge rows are new by construction. The batches' partitions are written with
    dynamic overwrite (a retry rewrites only them), then the batches are appended to
    ``_batches``, after all seven tables.
    """
    spark, batches = load.spark, list(batches) or [load.batch_no]
    # Only earlier batches count as existing, so a retry rewrites its rows.
    committed = read_warehouse_batches(spark, path, load.batch_no) if path_exists(spark, f"{path}/_batches") else None
    tables = _batched(load)
    for name, existing in (committed.tables() if committed else {}).items():
        if name.startswith("dim_"):
            tables[name] = tables[name].join(existing.select(*TABLE_KEYS[name]), TABLE_KEYS[name], "left_anti")
    _write_batched(tables, path, len(batches), load.inserted.count())
    done = {row.batch_no for row in spark.read.parquet(f"{path}/_batches").filter(F.col("batch_no").isin(batches)).collect()} if committed else set()
    if new := [(batch,) for batch in batches if batch not in done]:
        spark.createDataFrame(new, "batch_no int").coalesce(1).write.mode("append").parquet(f"{path}/_batches")


# The per-slug envelope summary stated in SQL (DuckDB dialect), over ``staged_postings``.
SINK_ENVELOPES_SQL = """
WITH r AS (SELECT * FROM staged_postings WHERE coalesce(job_id, '') <> ''),
per_slug AS (SELECT keyword_slug, arg_max(keyword, (batch_no, seq)) AS keyword, max(batch_no) AS last_batch
             FROM r GROUP BY 1),
keys AS (SELECT keyword_slug, job_id, min((batch_no, seq)) AS f FROM r GROUP BY 1, 2),
last_rows AS (SELECT r.keyword_slug, count(*) AS n FROM r JOIN per_slug p USING (keyword_slug)
              WHERE r.batch_no = p.last_batch GROUP BY 1),
counts AS (SELECT k.keyword_slug, count(*) AS total_jobs, count(*) FILTER (WHERE k.f[1] = p.last_batch) AS appended,
                  list(k.job_id ORDER BY k.f) AS job_ids
           FROM keys k JOIN per_slug p USING (keyword_slug) GROUP BY 1)
SELECT keyword_slug, keyword, total_jobs, appended AS appended_count, n - appended AS updated_count,
       'cleaned' AS stage, job_ids
FROM per_slug JOIN counts USING (keyword_slug) JOIN last_rows USING (keyword_slug)
"""


def _sink_warehouse_sql() -> str:
    from ..operators import analytics as A
    from ..operators import warehouse as W
    experience = (W.INSERTED_POSTINGS_CTE.rstrip() + W.experience_dimension_sql().rstrip()
                  + " SELECT * FROM dim_experience")
    objects = [("dim_date", "table", W.DIM_DATE_SQL), ("dim_company", "table", W.DIM_COMPANY_SQL),
               ("dim_location", "table", W.DIM_LOCATION_SQL), ("dim_experience", "table", experience),
               ("dim_skill", "table", W.DIM_SKILL_SQL), ("fact_job_postings", "table", W.FACT_ROWS_SQL),
               ("bridge_job_skill", "table", W.BRIDGE_JOB_SKILL_SQL), ("vw_top_skills", "view", A.TOP_SKILLS_SQL),
               ("vw_jobs_by_city", "view", A.JOBS_BY_CITY_SQL),
               ("vw_jobs_by_experience", "view", A.JOBS_BY_EXPERIENCE_SQL),
               ("vw_top_companies", "view", A.TOP_COMPANIES_SQL), ("vw_daily_trend", "view", A.DAILY_TREND_SQL)]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS object, '{kind}' AS kind, count(*) AS row_count FROM ({sql})"
                               for name, kind, sql in objects)


SINK_WAREHOUSE_SQL = _sink_warehouse_sql()
