"""Keyed merges: raw state, staging state and their counters.

Instead of rewriting a state file per batch, a merge is a grouped aggregate over an
append-only log: ``max_by``/``min_by`` of the whole row on the
arrival order. The aggregate is partial, so a hot key (one posting seen in every run) is
pre-reduced on the map side before the shuffle on the merge key, and the result does not
depend on how the log is batched or partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import keyword_slug
from .cleaning import CLEANED_FIELDS

RAW_STATE_FIELDS = ["title", "company", "location", "job_type", "experience", "skills",
                    "posted_date", "url", "scraped_at", "keyword"]
IDENTITY_FIELDS = ["title", "company", "location", "url", "keyword"]
VOLATILE_FIELDS = ["scraped_at", "posted_date", "skills", "experience", "job_type"]


def _arrival(*cols: str):
    return F.struct(*[F.col(c) for c in cols])


def upsert_raw(raw: DataFrame) -> DataFrame:
    """Raw state per (keyword slug, job_id): every field from the last arrival, NULLs included.

    ``job_id`` '' and NULL are keys like any other. ``first_seq`` fixes the row's position in
    the slug's file; ``versions`` counts merged rows.
    """
    order = _arrival("batch_no", "seq")
    return (raw.withColumn("keyword_slug", keyword_slug("keyword"))
            .groupBy("keyword_slug", "job_id")
            .agg(F.max_by(F.struct(*RAW_STATE_FIELDS), order).alias("last"),
                 F.min_by("seq", order).alias("first_seq"),
                 F.count(F.lit(1)).alias("versions"))
            .select("keyword_slug", "job_id", *[F.col("last")[c].alias(c) for c in RAW_STATE_FIELDS],
                    "first_seq", "versions"))


def refresh_columns(raw: DataFrame) -> DataFrame:
    """Partial upsert: volatile fields from the last arrival, identity fields from the first."""
    order = _arrival("batch_no", "seq")
    merged = (raw.withColumn("keyword_slug", keyword_slug("keyword"))
              .groupBy("keyword_slug", "job_id")
              .agg(F.min_by(F.struct(*IDENTITY_FIELDS, "seq"), order).alias("first"),
                   F.max_by(F.struct(*VOLATILE_FIELDS), order).alias("last"),
                   F.count(F.lit(1)).alias("versions")))
    pick = {c: F.col("first")[c] for c in IDENTITY_FIELDS}
    pick.update({c: F.col("last")[c] for c in VOLATILE_FIELDS})
    return merged.select("keyword_slug", "job_id", *[pick[c].alias(c) for c in RAW_STATE_FIELDS],
                         F.col("first")["seq"].alias("first_seq"), "versions")


def staging_rows(log: DataFrame) -> DataFrame:
    """Staging log rows that take part in merges: those with a non-blank job_id."""
    return log.filter(F.coalesce(F.col("job_id"), F.lit("")) != "")


def upsert_staging(log: DataFrame) -> DataFrame:
    """Staging state per (keyword slug, job_id) over a log of cleaned rows.

    The last arrival in (batch_no, seq) order supplies all 17 cleaned fields (NULLs
    overwrite); ``first_batch_no``/``first_seq`` mark the first arrival and ``last_batch_no``
    the last. Exact repeats of a row change nothing, so replaying a batch is harmless.
    """
    order = _arrival("batch_no", "seq")
    fields = [c for c in CLEANED_FIELDS if c != "job_id"]
    return (staging_rows(log)
            .groupBy("keyword_slug", "job_id")
            .agg(F.max_by(F.struct(*fields), order).alias("last"),
                 F.min(order).alias("first"),
                 F.max("batch_no").alias("last_batch_no"))
            .select("keyword_slug", "job_id", *[F.col("last")[c].alias(c) for c in fields],
                    F.col("first")["batch_no"].alias("first_batch_no"),
                    F.col("first")["seq"].alias("first_seq"), "last_batch_no"))


def staging_as_of_batch(log: DataFrame, n: int) -> DataFrame:
    """The staging state as it stood after batch ``n``; the filter reaches the scan."""
    return upsert_staging(log.filter(F.col("batch_no") <= F.lit(n)))


def first_arrivals(log: DataFrame) -> DataFrame:
    """(keyword_slug, job_id, first_batch_no) of every staged key."""
    return (staging_rows(log).groupBy("keyword_slug", "job_id")
            .agg(F.min("batch_no").alias("first_batch_no")))


def merge_counts(log: DataFrame) -> DataFrame:
    """Appended, updated and running total per (batch_no, keyword_slug).

    appended: ids first seen under the slug in this batch; updated: the batch's other rows
    (repeats and exact copies included); total: distinct ids under the slug after the batch.
    Both inputs of the final join are aggregates with one row per (batch, slug).
    """
    rows = staging_rows(log)
    per_batch = rows.groupBy("batch_no", "keyword_slug").agg(F.count(F.lit(1)).alias("rows"))
    appended = (first_arrivals(log)
                .groupBy(F.col("first_batch_no").alias("batch_no"), "keyword_slug")
                .agg(F.count(F.lit(1)).alias("appended")))
    running = Window.partitionBy("keyword_slug").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return (per_batch.join(appended, ["batch_no", "keyword_slug"], "left")
            .select("batch_no", "keyword_slug",
                    F.coalesce("appended", F.lit(0)).cast("long").alias("appended"),
                    (F.col("rows") - F.coalesce("appended", F.lit(0))).cast("long").alias("updated"))
            .withColumn("total", F.sum("appended").over(running).cast("long")))


# The staging merge counters stated in SQL (DuckDB dialect), over ``staged_postings``.
MERGE_COUNTS_SQL = """
WITH r AS (SELECT * FROM staged_postings WHERE coalesce(job_id, '') <> ''),
f AS (SELECT keyword_slug, job_id, min(batch_no) AS fb FROM r GROUP BY 1, 2),
pb AS (SELECT batch_no, keyword_slug, count(*) AS n FROM r GROUP BY 1, 2),
ap AS (SELECT fb AS batch_no, keyword_slug, count(*) AS a FROM f GROUP BY 1, 2)
SELECT batch_no, keyword_slug, coalesce(a, 0) AS appended, n - coalesce(a, 0) AS updated,
       CAST(sum(coalesce(a, 0)) OVER (PARTITION BY keyword_slug ORDER BY batch_no) AS BIGINT) AS total
FROM pb LEFT JOIN ap USING (batch_no, keyword_slug)
"""

# The staging state stated in SQL (DuckDB dialect), over ``staged_postings``.
UPSERT_STAGING_SQL = """
WITH r AS (SELECT * FROM staged_postings WHERE coalesce(job_id, '') <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no DESC, seq DESC) AS rn,
             first_value(batch_no) OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq) AS first_batch_no,
             first_value(seq) OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq) AS first_seq,
             max(batch_no) OVER (PARTITION BY keyword_slug, job_id) AS last_batch_no
      FROM r)
SELECT keyword_slug, job_id, url, keyword, title, company, job_type, location_raw, location_city, skills, skills_count,
       experience_label, experience_min, experience_max, days_ago, posted_date_raw, scraped_at, cleaned_at,
       first_batch_no, first_seq, last_batch_no
FROM o WHERE rn = 1
"""

# The raw state stated in SQL (DuckDB dialect), over ``raw_postings``.
UPSERT_RAW_SQL = """
WITH r AS (SELECT *, CASE WHEN coalesce(keyword, '') = '' THEN 'unknown'
                          ELSE trim(regexp_replace(lower(keyword), '[^a-z0-9]+', '_', 'g'), '_') END AS keyword_slug
           FROM raw_postings),
o AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no DESC, seq DESC) AS rn,
             first_value(seq) OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq) AS first_seq,
             count(*) OVER (PARTITION BY keyword_slug, job_id) AS versions
      FROM r)
SELECT keyword_slug, job_id, title, company, location, job_type, experience, skills, posted_date, url, scraped_at,
       keyword, first_seq, versions
FROM o WHERE rn = 1
"""

# The partial upsert stated in SQL (DuckDB dialect), over ``raw_postings``.
REFRESH_COLUMNS_SQL = """
WITH r AS (SELECT *, CASE WHEN coalesce(keyword, '') = '' THEN 'unknown'
                          ELSE trim(regexp_replace(lower(keyword), '[^a-z0-9]+', '_', 'g'), '_') END AS keyword_slug
           FROM raw_postings),
o AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no DESC, seq DESC) AS rn,
             row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no, seq) AS fn,
             count(*) OVER (PARTITION BY keyword_slug, job_id) AS versions
      FROM r),
firsts AS (SELECT keyword_slug, job_id, title, company, location, url, keyword, seq AS first_seq FROM o WHERE fn = 1),
lasts AS (SELECT keyword_slug, job_id, job_type, experience, skills, posted_date, scraped_at, versions FROM o WHERE rn = 1)
SELECT firsts.keyword_slug, firsts.job_id, title, company, location, job_type, experience, skills, posted_date, url,
       scraped_at, keyword, first_seq, versions
FROM firsts JOIN lasts ON firsts.keyword_slug = lasts.keyword_slug AND firsts.job_id IS NOT DISTINCT FROM lasts.job_id
"""

# The staging state after the middle batch of the log (the job's default), in SQL.
STAGING_AS_OF_BATCH_SQL = """
WITH n AS (SELECT max(batch_no) AS n FROM staged_postings),
r AS (SELECT * FROM staged_postings WHERE coalesce(job_id, '') <> '' AND batch_no <= (SELECT n FROM n)),
o AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no DESC, seq DESC) AS rn,
             max(batch_no) OVER (PARTITION BY keyword_slug, job_id) AS last_batch_no FROM r)
SELECT keyword_slug, job_id, title, company, location_city, skills, experience_label, days_ago, scraped_at, last_batch_no
FROM o WHERE rn = 1
"""
