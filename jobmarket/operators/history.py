"""History of postings: every version that a later arrival overwrites in the staging state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .merge import staging_rows

# A change in one of these makes a new version. Skills compare as sets.
WATCHED = ["title", "company", "job_type", "location_raw", "experience_label"]


def posting_history(log: DataFrame) -> DataFrame:
    """One row per version of a posting under a keyword slug, with the batches it held from and to.

    A version is a stretch of arrivals that agree in the watched fields and the skills, shown as
    its first arrival had them. The latest one has no ``to_batch``. Arrivals are compared within
    their batch first, so that a posting seen in every run brings little more than one row per run
    to the comparison across batches.
    """
    state = F.struct(*WATCHED, F.array_sort(F.array_distinct("skills")).alias("skills"))
    posting = Window.partitionBy("keyword_slug", "job_id").orderBy("batch_no", "seq")
    in_batch = Window.partitionBy("keyword_slug", "job_id", "batch_no").orderBy("seq")

    def changes(rows: DataFrame, arrivals) -> DataFrame:
        return (rows.withColumn("before", F.lag("state").over(arrivals))
                .filter(~F.col("before").eqNullSafe(F.col("state"))).drop("before"))

    rows = staging_rows(log).select("keyword_slug", "job_id", "batch_no", "seq", *WATCHED, "skills", state.alias("state"))
    return (changes(changes(rows, in_batch), posting)
            .select("keyword_slug", "job_id", F.row_number().over(posting).alias("version"),
                    F.col("batch_no").alias("from_batch"), F.lead("batch_no").over(posting).alias("to_batch"), *WATCHED, "skills"))


# The same in SQL (DuckDB dialect), over ``staged_postings``.
POSTING_HISTORY_SQL = f"""
WITH arrivals AS (SELECT *, row({", ".join(WATCHED)}, list_sort(list_distinct(skills))) AS state
                  FROM staged_postings WHERE coalesce(job_id, '') <> ''),
compared AS (SELECT *, lag(state) OVER w AS before, row_number() OVER w AS n FROM arrivals
             WINDOW w AS (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq)),
versions AS (SELECT * FROM compared WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT keyword_slug, job_id, row_number() OVER w AS version, batch_no AS from_batch, lead(batch_no) OVER w AS to_batch,
       {", ".join(WATCHED)}, skills
FROM versions WINDOW w AS (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq)
"""
