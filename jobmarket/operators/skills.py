"""Reports on the skill dimension: how long skills are in demand, and which are no skills at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS, iso_date, strip_ws
from .analytics import _SQL_ISO_DATE, _SQL_WS, half_up_percent
from .crawl import KNOWN_TERMS
from .warehouse import DIM_COMPANY_SQL, INSERTED_POSTINGS_CTE, Warehouse, normalized_skills


def skill_lifetime(wh: Warehouse) -> DataFrame:
    """First and last scrape date of each skill's postings and the runs that inserted them.

    Postings without a valid scrape date have none here. ``runs`` holds each run once, so it is
    no longer than the number of runs.
    """
    mentions = wh.inserted.select("batch_no", iso_date("scraped_at").alias("day"),
                                  F.explode(normalized_skills("skills")).alias("skill_name"))
    return mentions.groupBy("skill_name").agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                                              F.array_sort(F.collect_set("batch_no")).alias("runs"))


def plain_name(name: Column) -> Column:
    """A name without case, leading bullets, a trailing dash and extra white space."""
    bare = F.regexp_replace(F.lower(name), f"^[·{WS[1:-1]}]+", "")
    return strip_ws(F.regexp_replace(F.regexp_replace(bare, f"{WS}*-{WS}*$", ""), f"{WS}+", " "))


def noise_skills(wh: Warehouse) -> DataFrame:
    """Skills that are company names or terms of employment, with their share of all mentions."""
    total = wh.bridge.select(F.count(F.lit(1))).scalar()
    companies = wh.dim_company.select(plain_name(F.col("company_name")).alias("plain")).distinct().withColumn("kind", F.lit("company"))
    named = (wh.dim_skill.select("skill_id", "skill_name", plain_name(F.col("skill_name")).alias("plain")).filter("plain != ''")
             .join(companies, "plain", "left")
             .withColumn("kind", F.coalesce("kind", F.when(F.col("plain").isin(KNOWN_TERMS), F.lit("job term"))))
             .filter(F.col("kind").isNotNull()))
    mentions = wh.bridge.groupBy("skill_id").agg(F.count(F.lit(1)).alias("mentions"))
    return (named.join(mentions, "skill_id")
            .select("skill_name", "kind", "mentions", half_up_percent(F.col("mentions"), total, 2).alias("pct"))
            .orderBy(F.desc("mentions"), "skill_name"))


# Both in SQL (DuckDB dialect), over ``staged_postings``.
_MENTIONS_CTE = INSERTED_POSTINGS_CTE.rstrip() + f""",
items AS (SELECT job_id, batch_no, scraped_at, unnest(skills) AS item FROM inserted),
mentions AS (SELECT DISTINCT job_id, batch_no, scraped_at, lower(regexp_replace(item, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS skill_name
             FROM items)"""

SKILL_LIFETIME_SQL = _MENTIONS_CTE + f""",
dated AS (SELECT skill_name, batch_no, CASE WHEN regexp_full_match(scraped_at, '{_SQL_ISO_DATE}')
                                            THEN try_cast(left(scraped_at, 10) AS DATE) END AS day
          FROM mentions WHERE skill_name <> '')
SELECT skill_name, min(day) AS first_date, max(day) AS last_date, list_sort(list(DISTINCT batch_no)) AS runs FROM dated GROUP BY 1
"""


def _plain_sql(name: str) -> str:
    bare = f"regexp_replace(lower({name}), '^(·|{_SQL_WS})+', '')"
    return f"regexp_replace(regexp_replace(regexp_replace({bare}, '{_SQL_WS}*-{_SQL_WS}*$', ''), '{_SQL_WS}+', ' ', 'g'), '^ | $', '', 'g')"


NOISE_SKILLS_SQL = _MENTIONS_CTE + f""",
counts AS (SELECT skill_name, {_plain_sql("skill_name")} AS plain, count(*) AS mentions FROM mentions WHERE skill_name <> '' GROUP BY 1),
companies AS (SELECT DISTINCT {_plain_sql("company_name")} AS plain FROM ({DIM_COMPANY_SQL})),
kinds AS (SELECT *, CASE WHEN plain IN (SELECT plain FROM companies) THEN 'company'
                         WHEN plain IN ({", ".join(f"'{term}'" for term in KNOWN_TERMS)}) THEN 'job term' END AS kind FROM counts)
SELECT skill_name, kind, mentions,
       ((mentions * 20000 + (SELECT sum(mentions) FROM counts)) // (2 * (SELECT sum(mentions) FROM counts))) / 100.0 AS pct
FROM kinds WHERE kind IS NOT NULL AND plain <> ''
"""
