"""Drift of the scraper's selectors: fields that fall back to their default more often than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What the scraper stores when it finds nothing on a job card. Skills have an empty list instead.
TEXT_DEFAULTS = {"company": "Unknown", "job_type": "Unknown", "posted_date": "Unknown", "location": "Egypt",
                 "experience": "Not specified"}
FIELDS = [*TEXT_DEFAULTS, "skills"]


def _defaulted(field: str) -> Column:
    c = F.col(field)
    return c.isNull() | (F.size(c) == 0 if field == "skills" else c.isin("", TEXT_DEFAULTS[field]))


def selector_drift(raw: DataFrame, window: int = 7) -> DataFrame:
    """Per run, keyword and field: the share of postings with the default, and its change
    against the ``window`` runs before taken together (NULL if the keyword had no postings there).

    Postings are counted before anything is compared, so the window holds one row per run.
    """
    if window < 1:
        raise ValueError("window must be 1 at least")
    counts = raw.groupBy("batch_no", "keyword").agg(F.count(F.lit(1)).alias("postings"),
                                                    *[F.count_if(_defaulted(f)).alias(f) for f in FIELDS])
    before = Window.partitionBy("keyword").orderBy("batch_no").rangeBetween(-window, -1)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("defaulted"), F.sum(f).over(before).alias("earlier"))
                       for f in FIELDS])
    share = F.col("f.defaulted") / F.col("postings")
    previous = F.col("f.earlier") / F.col("earlier_postings")
    return (counts.withColumn("earlier_postings", F.sum("postings").over(before)).withColumn("fields", fields)
            .select("batch_no", "keyword", "postings", "earlier_postings", F.explode("fields").alias("f"))
            .select("batch_no", "keyword", "f.field", "postings", "f.defaulted", share.alias("share"),
                    previous.alias("previous_share"), (share - previous).alias("change")))


# The same in SQL (DuckDB dialect), over ``raw_postings``.
SELECTOR_DRIFT_SQL = """
WITH flags AS (SELECT batch_no, keyword, unnest([""" + ", ".join(
    f"{{'field': '{field}', 'hit': coalesce({field}, '') IN ('', '{default}')}}" for field, default in TEXT_DEFAULTS.items()) + """,
    {'field': 'skills', 'hit': coalesce(len(skills), 0) = 0}]) AS f FROM raw_postings),
counts AS (SELECT batch_no, keyword, f.field AS field, count(*) AS postings, count(*) FILTER (WHERE f.hit) AS defaulted
           FROM flags GROUP BY ALL),
earlier AS (SELECT c.batch_no, c.keyword, c.field, sum(p.defaulted) / sum(p.postings) AS previous_share
            FROM counts c JOIN counts p ON p.keyword = c.keyword AND p.field = c.field
                                       AND p.batch_no BETWEEN c.batch_no - 7 AND c.batch_no - 1 GROUP BY ALL)
SELECT batch_no, keyword, field, postings, defaulted, defaulted / postings AS share, previous_share,
       defaulted / postings - previous_share AS change
FROM counts LEFT JOIN earlier USING (batch_no, keyword, field)
"""
