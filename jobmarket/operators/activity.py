"""Posting activity across daily runs: lifetimes, churn, keyword overlap and run summaries.

Each report first reduces the postings to distinct (job_id, batch) or (job_id, keyword)
pairs with a partial aggregate, so a posting seen in every run (a hot key) costs one row per
run, not one per sighting, before any shuffle on job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import keyword_slug


def with_id(raw: DataFrame) -> DataFrame:
    """Postings whose job_id is neither NULL nor ''."""
    return raw.filter(F.coalesce(F.col("job_id"), F.lit("")) != "")


def posting_lifetime(raw: DataFrame) -> DataFrame:
    per_run = (with_id(raw).groupBy("job_id", "batch_no", "keyword")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_run.groupBy("job_id")
            .agg(F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch"),
                 F.count_distinct("batch_no").alias("runs_seen"), F.sum("n").cast("long").alias("sightings"),
                 F.count_distinct("keyword").alias("keywords"))
            .withColumn("span_days", (F.col("last_batch") - F.col("first_batch")).cast("int")))


def listing_churn(raw: DataFrame) -> DataFrame:
    """Per run 1..last: active, new, returning (in the previous run) and dropped ids."""
    pairs = with_id(raw).select("job_id", "batch_no").distinct()
    first = pairs.groupBy("job_id").agg(F.min("batch_no").alias("batch_no"))
    new = first.groupBy("batch_no").agg(F.count(F.lit(1)).alias("new"))
    prev = pairs.select("job_id", (F.col("batch_no") + 1).alias("batch_no"), F.lit(True).alias("was"))
    cur = pairs.select("job_id", "batch_no", F.lit(True).alias("is"))
    moves = (cur.join(prev, ["job_id", "batch_no"], "full")
             .groupBy("batch_no")
             .agg(F.count_if(F.col("is").isNotNull()).alias("active"),
                  F.count_if(F.col("is").isNotNull() & F.col("was").isNotNull()).alias("returning"),
                  F.count_if(F.col("is").isNull()).alias("dropped")))
    runs = (raw.agg(F.max("batch_no").alias("m"))
            .filter("m >= 1").select(F.explode(F.sequence(F.lit(1), "m")).alias("batch_no")))
    return (runs.join(moves, "batch_no", "left").join(new, "batch_no", "left")
            .select(F.col("batch_no").cast("int"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active", "new", "returning", "dropped")])
            .orderBy("batch_no"))


def cross_keyword_postings(raw: DataFrame) -> DataFrame:
    """Postings found under two or more keywords; one group holds at most one row per keyword."""
    per_kw = (with_id(raw).groupBy("job_id", "keyword")
              .agg(F.min(F.struct("batch_no", "seq")).alias("first")))
    return (per_kw.groupBy("job_id")
            .agg(F.array_sort(F.collect_list("keyword")).alias("keywords"),
                 F.min_by("keyword", "first").alias("first_keyword"))
            .withColumn("n_keywords", F.size("keywords"))
            .filter(F.col("n_keywords") >= 2)
            .select("job_id", "keywords", "n_keywords", "first_keyword"))


def keyword_overlap(raw: DataFrame) -> DataFrame:
    """Shared postings and Jaccard overlap for each pair of keywords.

    Pairs are formed per posting from its distinct keywords, so the work per posting is
    bounded by the square of the number of search keywords it appears under.
    """
    pairs = with_id(raw).select("job_id", "keyword").distinct()
    sizes = pairs.groupBy("keyword").agg(F.count(F.lit(1)).alias("ids"))
    a, b = pairs.alias("a"), pairs.alias("b")
    shared = (a.join(b, (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.keyword") < F.col("b.keyword")))
              .groupBy(F.col("a.keyword").alias("keyword_a"), F.col("b.keyword").alias("keyword_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    return (shared.join(sa, F.col("keyword_a") == F.col("sa.keyword"))
            .join(sb, F.col("keyword_b") == F.col("sb.keyword"))
            .select("keyword_a", "keyword_b", F.col("shared").cast("long"),
                    (F.col("shared") / (F.col("sa.ids") + F.col("sb.ids") - F.col("shared"))).cast("double").alias("jaccard")))


def run_summary(raw: DataFrame, start_date: str = "2026-09-01") -> DataFrame:
    """One summary row per run (batch): raw, published, cleaned and loaded counts.

    Every row of a run is published and cleaned; staging files are the distinct slugs that
    received a non-blank id; the warehouse loads each id the first run it appears in.
    """
    blank = F.coalesce(F.col("job_id"), F.lit("")) == ""
    slug = keyword_slug(F.coalesce(F.col("keyword"), F.lit("")))
    per_run = raw.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("raw_jobs"),
        F.count_distinct(F.when(~blank, slug)).alias("staging_files"))
    loaded = (with_id(raw).groupBy("job_id").agg(F.min("batch_no").alias("batch_no"))
              .groupBy("batch_no").agg(F.count(F.lit(1)).alias("warehouse_loaded")))
    return (per_run.join(loaded, "batch_no", "left")
            .select(F.date_format(F.date_add(F.lit(start_date).cast("date"), (F.col("batch_no") - 1).cast("int")),
                                  "yyyy-MM-dd").alias("run_date"),
                    F.col("batch_no").cast("int"), F.col("raw_jobs").cast("long"),
                    F.col("raw_jobs").cast("long").alias("published"), F.col("raw_jobs").cast("long").alias("cleaned"),
                    F.col("staging_files").cast("long"), F.lit("kafka").alias("kafka_mode"),
                    F.coalesce("warehouse_loaded", F.lit(0)).cast("long").alias("warehouse_loaded"))
            .orderBy("batch_no"))


# -- the same reports stated in SQL (DuckDB dialect), over tables registered by name --------
POSTING_LIFETIME_SQL = """
SELECT job_id, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       count(DISTINCT batch_no) AS runs_seen, count(*) AS sightings, count(DISTINCT keyword) AS keywords,
       max(batch_no) - min(batch_no) AS span_days
FROM raw_postings WHERE coalesce(job_id, '') <> '' GROUP BY job_id
"""

KEYWORD_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT job_id, keyword FROM raw_postings WHERE coalesce(job_id, '') <> ''),
s AS (SELECT keyword, count(*) AS ids FROM p GROUP BY keyword),
sh AS (SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared
       FROM p a JOIN p b ON a.job_id = b.job_id AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT keyword_a, keyword_b, shared, shared / (sa.ids + sb.ids - shared) AS jaccard
FROM sh JOIN s sa ON sa.keyword = keyword_a JOIN s sb ON sb.keyword = keyword_b
"""

CROSS_KEYWORD_POSTINGS_SQL = """
WITH p AS (SELECT job_id, keyword, min((batch_no, seq)) AS f FROM raw_postings
           WHERE coalesce(job_id, '') <> '' GROUP BY job_id, keyword)
SELECT job_id, list_sort(list(keyword)) AS keywords, count(*)::INT AS n_keywords, arg_min(keyword, f) AS first_keyword
FROM p GROUP BY job_id HAVING count(*) >= 2
"""

LISTING_CHURN_SQL = """
WITH p AS (SELECT DISTINCT job_id, batch_no FROM raw_postings WHERE coalesce(job_id, '') <> ''),
runs AS (SELECT range::INT AS batch_no FROM range(1, (SELECT coalesce(max(batch_no), 0) FROM raw_postings) + 1)),
cur AS (SELECT batch_no, count(*) AS active FROM p GROUP BY 1),
nw AS (SELECT b AS batch_no, count(*) AS new FROM (SELECT job_id, min(batch_no) AS b FROM p GROUP BY 1) GROUP BY 1),
ret AS (SELECT c.batch_no, count(*) AS "returning" FROM p c JOIN p q ON c.job_id = q.job_id AND q.batch_no = c.batch_no - 1
        GROUP BY 1),
drp AS (SELECT q.batch_no + 1 AS batch_no, count(*) AS dropped FROM p q
        LEFT JOIN p c ON c.job_id = q.job_id AND c.batch_no = q.batch_no + 1 WHERE c.job_id IS NULL GROUP BY 1)
SELECT r.batch_no, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce("returning", 0) AS "returning",
       coalesce(dropped, 0) AS dropped
FROM runs r LEFT JOIN cur USING (batch_no) LEFT JOIN nw USING (batch_no) LEFT JOIN ret USING (batch_no)
LEFT JOIN drp USING (batch_no)
"""

RUN_SUMMARY_SQL = """
WITH r AS (SELECT *, CASE WHEN coalesce(keyword, '') = '' THEN 'unknown'
                          ELSE trim(regexp_replace(lower(keyword), '[^a-z0-9]+', '_', 'g'), '_') END AS slug
           FROM raw_postings),
loaded AS (SELECT b AS batch_no, count(*) AS warehouse_loaded
           FROM (SELECT job_id, min(batch_no) AS b FROM r WHERE coalesce(job_id, '') <> '' GROUP BY 1) GROUP BY 1)
SELECT strftime(DATE '2026-09-01' + (batch_no - 1), '%Y-%m-%d') AS run_date, batch_no, count(*) AS raw_jobs,
       count(*) AS published, count(*) AS cleaned,
       count(DISTINCT CASE WHEN coalesce(job_id, '') <> '' THEN slug END) AS staging_files, 'kafka' AS kafka_mode,
       coalesce(any_value(warehouse_loaded), 0) AS warehouse_loaded
FROM r LEFT JOIN loaded USING (batch_no) GROUP BY batch_no
"""

SINK_TOPIC_SQL = """
SELECT source_file, count(*) AS sent FROM raw_postings GROUP BY source_file
"""
