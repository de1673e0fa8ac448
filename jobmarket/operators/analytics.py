"""Market reports over the warehouse.

Every report aggregates the fact or bridge table by surrogate id first (partial, map-side
aggregation), and only then joins the much smaller aggregate to a dimension for names.
Totals used in shares are scalar subqueries, evaluated once and inlined as a value, so no
report needs a single-partition window or a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS, strip_ws
from .warehouse import (DIM_COMPANY_SQL, DIM_SKILL_SQL, INSERTED_POSTINGS_CTE, Warehouse,
                        experience_dimension_sql)


def _count() -> Column:
    return F.count(F.lit(1))


def half_up_percent(part: Column, total: Column, scale: int, precision: int = 27) -> Column:
    """100 * part / total rounded half up to ``scale`` decimals, computed exactly in integers."""
    m = 10 ** (scale + 2)
    q = F.floor((part.cast("long") * (2 * m) + total) / (total * 2)).cast(f"decimal({precision},0)")
    return F.when(total > 0, (q / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})"))


def _scalar_count(df: DataFrame) -> Column:
    return df.select(_count()).scalar()


def top_skills(wh: Warehouse) -> DataFrame:
    """Postings per skill and its share of all skill mentions (bridge rows), to 2 decimals."""
    total = _scalar_count(wh.bridge)
    per = wh.bridge.groupBy("skill_id").agg(_count().alias("job_count"))
    return (per.join(wh.dim_skill.select("skill_id", "skill_name"), "skill_id")
            .select("skill_name", "job_count", half_up_percent(F.col("job_count"), total, 2).alias("pct"))
            .orderBy(F.desc("job_count"), "skill_name"))


def jobs_by_city(wh: Warehouse) -> DataFrame:
    per = wh.fact.groupBy("location_id").agg(_count().alias("n"))
    return (per.join(wh.dim_location.select("location_id", "city"), "location_id")
            .groupBy("city").agg(F.sum("n").cast("long").alias("job_count"))
            .orderBy(F.desc("job_count"), "city"))


def jobs_by_experience(wh: Warehouse) -> DataFrame:
    per = wh.fact.groupBy("experience_id").agg(_count().alias("job_count"))
    return (per.join(wh.dim_experience.select("experience_id", "level", "label", "min_years"), "experience_id")
            .select("level", "label", "min_years", "job_count")
            .orderBy(F.asc_nulls_last("min_years"), "label"))


def top_companies(wh: Warehouse, k: int | None = None) -> DataFrame:
    per = wh.fact.groupBy("company_id").agg(_count().alias("job_count"))
    out = (per.join(wh.dim_company.select("company_id", "company_name"), "company_id")
           .select("company_name", "job_count").orderBy(F.desc("job_count"), "company_name"))
    return out.limit(k) if k is not None else out


def daily_trend(wh: Warehouse) -> DataFrame:
    per = wh.fact.groupBy("scraped_date_id").agg(_count().alias("jobs_scraped"))
    return (per.join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date", "day_name"),
                     "scraped_date_id")
            .select("full_date", "day_name", "jobs_scraped").orderBy("full_date"))


def _fact_in_range(wh: Warehouse, date_from, date_to) -> DataFrame:
    dates = wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date")
    if date_from is not None:
        dates = dates.filter(F.col("full_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        dates = dates.filter(F.col("full_date") <= F.lit(date_to).cast("date"))
    return wh.fact.join(dates, "scraped_date_id", "left_semi")


def market_kpis(wh: Warehouse, date_from=None, date_to=None) -> DataFrame:
    """Postings and exact distinct companies, skills and cities over a scrape-date range."""
    facts = _fact_in_range(wh, date_from, date_to)
    postings = facts.select(_count()).scalar()
    companies = facts.select(F.count_distinct("company_id")).scalar()
    skills = (wh.bridge.join(facts.select("posting_id"), "posting_id", "left_semi")
              .select(F.count_distinct("skill_id")).scalar())
    locs = facts.groupBy("location_id").agg(F.lit(1).alias("x")).select("location_id")
    cities = (wh.dim_location.join(locs, "location_id", "left_semi")
              .select(F.count_distinct("city")).scalar())
    one = wh.spark.range(1)
    return one.select(F.lit(date_from).cast("date").alias("date_from"), F.lit(date_to).cast("date").alias("date_to"),
                      postings.cast("long").alias("postings"), companies.cast("long").alias("companies"),
                      skills.cast("long").alias("skills"), cities.cast("long").alias("cities"))


def level_share(wh: Warehouse) -> DataFrame:
    """Percent of postings per experience level, to 1 decimal; seeded levels win."""
    total = _scalar_count(wh.fact)
    per = wh.fact.groupBy("experience_id").agg(_count().alias("n"))
    return (per.join(wh.dim_experience.select("experience_id", "level"), "experience_id")
            .groupBy("level").agg(F.sum("n").cast("long").alias("postings"))
            .select("level", "postings", half_up_percent(F.col("postings"), total, 1).alias("pct"))
            .orderBy(F.desc("postings"), "level"))


def _fact_levels(wh: Warehouse) -> DataFrame:
    # dim_experience grows with unparsed labels, so the join strategy is left to adaptive
    # execution, which broadcasts it only when its runtime size is under the threshold.
    return wh.fact.join(wh.dim_experience.select("experience_id", "level"), "experience_id")


def city_level_matrix(wh: Warehouse) -> DataFrame:
    """Postings per (city, level) with city subtotals and a grand total (a rollup)."""
    per = wh.fact.groupBy("location_id", "experience_id").agg(_count().alias("n"))
    named = (per.join(wh.dim_location.select("location_id", "city"), "location_id")
             .join(wh.dim_experience.select("experience_id", "level"), "experience_id"))
    return (named.rollup("city", "level").agg(F.sum("n").cast("long").alias("postings"))
            .select("city", "level", "postings"))


def _skill_names(wh: Warehouse) -> DataFrame:
    return wh.dim_skill.select("skill_id", "skill_name")


def _top_k(df: DataFrame, group: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc("job_count"), "skill_name")
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def skills_by_keyword(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top-k skills per search keyword with their share of the keyword's postings."""
    kw = wh.fact.select("posting_id", "keyword")
    postings = kw.groupBy("keyword").agg(_count().alias("postings"))
    pairs = (wh.bridge.join(kw, "posting_id").groupBy("keyword", "skill_id").agg(_count().alias("job_count"))
             .join(_skill_names(wh), "skill_id"))
    ranked = _top_k(pairs, "keyword", k).alias("r")
    # A NULL keyword is a group of its own, so the join to its posting count is null-safe.
    totals = postings.alias("t")
    return (ranked.join(totals, F.col("r.keyword").eqNullSafe(F.col("t.keyword")))
            .select(F.col("r.keyword").alias("keyword"), "rank", "skill_name", "job_count",
                    (F.col("job_count") / F.col("postings")).cast("double").alias("share")))


def skills_by_level(wh: Warehouse, k: int = 10) -> DataFrame:
    lv = _fact_levels(wh).select("posting_id", "level")
    postings = lv.groupBy("level").agg(_count().alias("postings"))
    pairs = (wh.bridge.join(lv, "posting_id").groupBy("level", "skill_id").agg(_count().alias("job_count"))
             .join(_skill_names(wh), "skill_id"))
    ranked = _top_k(pairs, "level", k).join(postings, "level")
    return ranked.select("level", "rank", "skill_name", "job_count",
                         (F.col("job_count") / F.col("postings")).cast("double").alias("share"))


def company_skill_profile(wh: Warehouse, min_postings: int = 5, k: int = 5) -> DataFrame:
    """The k most requested skills of each company with at least ``min_postings`` postings."""
    per_company = wh.fact.groupBy("company_id").agg(_count().alias("postings")).filter(F.col("postings") >= min_postings)
    fc = wh.fact.select("posting_id", "company_id").join(per_company.select("company_id"), "company_id", "left_semi")
    pairs = (wh.bridge.join(fc, "posting_id").groupBy("company_id", "skill_id").agg(_count().alias("job_count"))
             .join(_skill_names(wh), "skill_id"))
    ranked = _top_k(pairs, "company_id", k).join(per_company, "company_id")
    return (ranked.join(wh.dim_company.select("company_id", "company_name"), "company_id")
            .select("company_name", "rank", "skill_name", "job_count", F.col("postings").cast("long")))


def daily_trend_by_keyword(wh: Warehouse) -> DataFrame:
    per = wh.fact.groupBy("keyword", "scraped_date_id").agg(_count().alias("postings"))
    dated = per.join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date"), "scraped_date_id")
    w = Window.partitionBy("keyword").orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return dated.select("keyword", "full_date", "postings",
                        F.sum("postings").over(w).cast("long").alias("cumulative"))


def skill_daily_trend(wh: Warehouse) -> DataFrame:
    """Postings per (skill, scrape date) with a 7-calendar-day moving sum (a range frame)."""
    dates = wh.fact.select("posting_id", "scraped_date_id")
    per = (wh.bridge.join(dates, "posting_id").groupBy("skill_id", "scraped_date_id").agg(_count().alias("job_count"))
           .join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date"), "scraped_date_id")
           .join(_skill_names(wh), "skill_id"))
    day = F.unix_date("full_date")
    w = Window.partitionBy("skill_name").orderBy(day).rangeBetween(-6, 0)
    return per.select("skill_name", "full_date", "job_count",
                      F.sum("job_count").over(w).cast("long").alias("moving_7d"))


def _mentions_by_date(wh: Warehouse) -> DataFrame:
    dates = wh.fact.select("posting_id", "scraped_date_id")
    return (wh.bridge.join(dates, "posting_id").groupBy("skill_id", "scraped_date_id").agg(_count().alias("n"))
            .join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date"), "scraped_date_id"))


def rising_skills(wh: Warehouse, split=None, min_mentions: int = 20) -> DataFrame:
    """Skills whose share of mentions grew most from before ``split`` to on/after it."""
    per = _mentions_by_date(wh)
    latest = (wh.fact.join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date"), "scraped_date_id")
              .select(F.max("full_date")).scalar())
    split_col = F.lit(split).cast("date") if split is not None else F.date_sub(latest, 29)
    after = F.col("full_date") >= split_col
    per_skill = per.groupBy("skill_id").agg(
        F.sum(F.when(~after, F.col("n")).otherwise(0)).cast("long").alias("before_mentions"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).cast("long").alias("after_mentions"))
    totals = per.agg(F.sum(F.when(~after, F.col("n")).otherwise(0)).alias("b"),
                     F.sum(F.when(after, F.col("n")).otherwise(0)).alias("a"))
    total_before = totals.select("b").scalar()
    total_after = totals.select("a").scalar()
    return (per_skill.filter((F.col("before_mentions") >= min_mentions) & (F.col("after_mentions") >= min_mentions))
            .join(_skill_names(wh), "skill_id")
            .select("skill_name", "before_mentions", "after_mentions",
                    (F.col("before_mentions") / total_before).cast("double").alias("before_share"),
                    (F.col("after_mentions") / total_after).cast("double").alias("after_share"))
            .withColumn("change", F.col("after_share") - F.col("before_share"))
            .orderBy(F.desc("change"), "skill_name"))


AGE_BUCKETS = ["0", "1-6", "7-13", "14-29", "30-59", "60+", "unknown"]


def posting_age_histogram(wh: Warehouse) -> DataFrame:
    """Postings per age bucket; all seven buckets appear, empty ones with 0."""
    d = F.col("days_ago")
    bucket = (F.when(d.isNull(), "unknown").when(d <= 0, "0").when(d <= 6, "1-6").when(d <= 13, "7-13")
              .when(d <= 29, "14-29").when(d <= 59, "30-59").otherwise("60+"))
    total = _scalar_count(wh.fact)
    counts = wh.fact.groupBy(bucket.alias("bucket")).agg(_count().alias("postings"))
    buckets = wh.spark.createDataFrame([(b, i) for i, b in enumerate(AGE_BUCKETS)], "bucket string, ord int")
    return (buckets.join(counts, "bucket", "left")
            .select("bucket", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"), "ord")
            .withColumn("share", F.when(total > 0, F.col("postings") / total).otherwise(F.lit(0.0)).cast("double"))
            .orderBy("ord").drop("ord"))


def posting_date_trend(wh: Warehouse) -> DataFrame:
    """Postings per estimated posting date (scrape date minus age); unknown ages under NULL."""
    per = wh.fact.groupBy("scraped_date_id", "days_ago").agg(_count().alias("n"))
    dated = per.join(wh.dim_date.select(F.col("date_id").alias("scraped_date_id"), "full_date"), "scraped_date_id")
    posted = F.when(F.col("days_ago").isNotNull(), F.date_sub("full_date", F.col("days_ago")))
    return (dated.groupBy(posted.alias("posted_date")).agg(F.sum("n").cast("long").alias("postings"))
            .orderBy(F.asc_nulls_last("posted_date")))


def skill_cooccurrence(wh: Warehouse, min_postings: int = 5) -> DataFrame:
    """Skill pairs linked to at least ``min_postings`` postings together, with lift.

    Pairs are formed per posting (a self-join of the bridge on posting_id), which is bounded
    by the square of one posting's skill count, never by a group's size. Skills below
    ``min_postings`` on their own cannot reach it in a pair and are dropped first.
    """
    n = _scalar_count(wh.fact)
    counts = wh.bridge.groupBy("skill_id").agg(_count().alias("cnt"))
    frequent = counts.filter(F.col("cnt") >= min_postings)
    links = (wh.bridge.join(frequent.select("skill_id"), "skill_id", "left_semi")
             .join(_skill_names(wh), "skill_id").select("posting_id", "skill_name"))
    a, b = links.alias("a"), links.alias("b")
    pairs = (a.join(b, (F.col("a.posting_id") == F.col("b.posting_id")) & (F.col("a.skill_name") < F.col("b.skill_name")))
             .groupBy(F.col("a.skill_name").alias("skill_a"), F.col("b.skill_name").alias("skill_b"))
             .agg(_count().alias("postings")).filter(F.col("postings") >= min_postings))
    named = frequent.join(_skill_names(wh), "skill_id").select("skill_name", "cnt")
    ca, cb = named.alias("ca"), named.alias("cb")
    return (pairs.join(ca, F.col("skill_a") == F.col("ca.skill_name")).join(cb, F.col("skill_b") == F.col("cb.skill_name"))
            .select("skill_a", "skill_b", "postings",
                    (F.col("postings") * n / (F.col("ca.cnt") * F.col("cb.cnt"))).cast("double").alias("lift")))


def _alias_groups(names: DataFrame, name_col: str, key: Column, weight: DataFrame, weight_col: str) -> DataFrame:
    keyed = names.select(name_col, key.alias("alias_key")).join(weight, name_col, "left")
    return (keyed.groupBy("alias_key")
            .agg(F.array_sort(F.collect_set(name_col)).alias("variants"),
                 F.coalesce(F.sum(weight_col), F.lit(0)).cast("long").alias(weight_col))
            .filter(F.size("variants") >= 2))


def company_key(name: Column) -> Column:
    """A company name without case, extra white space and a trailing dash."""
    return strip_ws(F.regexp_replace(F.regexp_replace(F.lower(name), f"{WS}*-{WS}*$", ""), f"{WS}+", " "))


def skill_key(name: Column | str) -> Column:
    """A skill name without leading bullets, extra white space and a trailing dash."""
    bare = F.regexp_replace(name, f"^[·{WS[1:-1]}]+", "")
    return F.regexp_replace(F.regexp_replace(bare, f"{WS}*-{WS}*$", ""), f"{WS}+", " ")


def company_aliases(wh: Warehouse) -> DataFrame:
    """Company names equal up to case, spacing and a trailing dash, for review.

    Groups hold only names that normalise to one key, so their size is bounded by the
    spellings of one company, not by its postings.
    """
    key = company_key(F.col("company_name"))
    postings = (wh.fact.groupBy("company_id").agg(_count().alias("postings"))
                .join(wh.dim_company.select("company_id", "company_name"), "company_id").select("company_name", "postings"))
    return _alias_groups(wh.dim_company, "company_name", key, postings, "postings")


def skill_aliases(wh: Warehouse) -> DataFrame:
    key = skill_key("skill_name")
    mentions = (wh.bridge.groupBy("skill_id").agg(_count().alias("mentions"))
                .join(_skill_names(wh), "skill_id").select("skill_name", "mentions"))
    return _alias_groups(wh.dim_skill, "skill_name", key, mentions, "mentions")


# Reports stated in SQL (DuckDB dialect) over ``staged_postings``, on top of the loader's
# insertion rule. White space is Unicode white space, as in the Spark rules.
_SQL_WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]"

TOP_SKILLS_SQL = INSERTED_POSTINGS_CTE.rstrip() + f""",
links AS (SELECT DISTINCT job_id, lower(regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS skill_name
          FROM (SELECT job_id, unnest(skills) AS s FROM inserted)),
counts AS (SELECT skill_name, count(*) AS job_count FROM links WHERE skill_name <> '' GROUP BY 1)
SELECT skill_name, job_count,
       CAST(((job_count * 20000 + (SELECT sum(job_count) FROM counts)) // (2 * (SELECT sum(job_count) FROM counts)))
            / 100.0 AS DOUBLE) AS pct
FROM counts
"""

JOBS_BY_CITY_SQL = INSERTED_POSTINGS_CTE + """
SELECT CASE WHEN coalesce(location_city, '') = '' THEN 'Unknown' ELSE location_city END AS city, count(*) AS job_count
FROM inserted GROUP BY 1
"""

TOP_COMPANIES_SQL = INSERTED_POSTINGS_CTE + """
SELECT CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END AS company_name, count(*) AS job_count
FROM inserted GROUP BY 1
"""

_SQL_ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
                 r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")

DAILY_TREND_SQL = INSERTED_POSTINGS_CTE.rstrip() + f""",
dated AS (SELECT coalesce(CASE WHEN regexp_full_match(scraped_at, '{_SQL_ISO_DATE}')
                               THEN try_cast(left(scraped_at, 10) AS DATE) END,
                          DATE '2026-09-01' + (batch_no - 1)) AS full_date FROM inserted)
SELECT full_date, dayname(full_date) AS day_name, count(*) AS jobs_scraped FROM dated GROUP BY 1
"""

POSTING_AGE_HISTOGRAM_SQL = INSERTED_POSTINGS_CTE.rstrip() + """,
buckets AS (SELECT * FROM (VALUES ('0'), ('1-6'), ('7-13'), ('14-29'), ('30-59'), ('60+'), ('unknown')) t(bucket)),
counted AS (SELECT CASE WHEN days_ago IS NULL THEN 'unknown' WHEN days_ago <= 0 THEN '0' WHEN days_ago <= 6 THEN '1-6'
                        WHEN days_ago <= 13 THEN '7-13' WHEN days_ago <= 29 THEN '14-29'
                        WHEN days_ago <= 59 THEN '30-59' ELSE '60+' END AS bucket, count(*) AS n
            FROM inserted GROUP BY 1)
SELECT bucket, coalesce(n, 0) AS postings,
       CASE WHEN (SELECT count(*) FROM inserted) > 0 THEN coalesce(n, 0) / (SELECT count(*) FROM inserted)
            ELSE 0.0 END AS share
FROM buckets LEFT JOIN counted USING (bucket)
"""


LEVEL_SHARE_SQL = INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip() + """
SELECT level, count(*) AS postings,
       CAST(((count(*) * 2000 + (SELECT count(*) FROM inserted)) // (2 * (SELECT count(*) FROM inserted))) / 10.0
            AS DOUBLE) AS pct
FROM fact_levels GROUP BY level
"""

JOBS_BY_EXPERIENCE_SQL = INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip() + """
SELECT level, label, min_years, count(*) AS job_count FROM fact_levels GROUP BY 1, 2, 3
"""

MARKET_KPIS_SQL = INSERTED_POSTINGS_CTE.rstrip() + f""",
links AS (SELECT DISTINCT job_id, lower(regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS skill_name
          FROM (SELECT job_id, unnest(skills) AS s FROM inserted))
SELECT NULL::DATE AS date_from, NULL::DATE AS date_to, (SELECT count(*) FROM inserted) AS postings,
       (SELECT count(DISTINCT CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END) FROM inserted)
           AS companies,
       (SELECT count(DISTINCT skill_name) FROM links WHERE skill_name <> '') AS skills,
       (SELECT count(DISTINCT CASE WHEN coalesce(location_city, '') = '' THEN 'Unknown' ELSE location_city END)
        FROM inserted) AS cities
"""

RECONCILE_COUNTS_SQL = INSERTED_POSTINGS_CTE.rstrip() + """,
state AS (SELECT DISTINCT keyword_slug, job_id FROM r),
per_log AS (SELECT keyword_slug, count(*) AS log_rows, count(*) FILTER (WHERE coalesce(job_id, '') = '') AS blank_ids
            FROM staged_postings GROUP BY 1),
per_state AS (SELECT s.keyword_slug, count(*) AS state_rows,
                     count(*) FILTER (WHERE i.keyword_slug = s.keyword_slug) AS inserted,
                     count(*) FILTER (WHERE i.keyword_slug <> s.keyword_slug) AS elsewhere
              FROM state s LEFT JOIN inserted i ON i.job_id = s.job_id GROUP BY 1)
SELECT keyword_slug, log_rows, blank_ids, coalesce(state_rows, 0) AS state_rows, coalesce(inserted, 0) AS inserted,
       coalesce(elsewhere, 0) AS elsewhere
FROM per_log LEFT JOIN per_state USING (keyword_slug)
"""

_SQL_FULL_DATE = (f"coalesce(CASE WHEN regexp_full_match(scraped_at, '{_SQL_ISO_DATE}') "
                  "THEN try_cast(left(scraped_at, 10) AS DATE) END, DATE '2026-09-01' + (batch_no - 1))")
_SQL_LINKS = f""",
links AS (SELECT DISTINCT job_id, lower(regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS skill_name
          FROM (SELECT job_id, unnest(skills) AS s FROM inserted))"""

DAILY_TREND_BY_KEYWORD_SQL = INSERTED_POSTINGS_CTE.rstrip() + f""",
per AS (SELECT substr(keyword, 1, 50) AS keyword, {_SQL_FULL_DATE} AS full_date, count(*) AS postings
        FROM inserted GROUP BY 1, 2)
SELECT keyword, full_date, postings,
       CAST(sum(postings) OVER (PARTITION BY keyword ORDER BY full_date) AS BIGINT) AS cumulative
FROM per
"""

POSTING_DATE_TREND_SQL = INSERTED_POSTINGS_CTE + f"""
SELECT CASE WHEN days_ago IS NOT NULL THEN {_SQL_FULL_DATE} - days_ago END AS posted_date, count(*) AS postings
FROM inserted GROUP BY 1
"""

CITY_LEVEL_MATRIX_SQL = INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip() + """
SELECT city, level, count(*) AS postings
FROM (SELECT CASE WHEN coalesce(location_city, '') = '' THEN 'Unknown' ELSE location_city END AS city, level
      FROM fact_levels)
GROUP BY ROLLUP (city, level)
"""

SKILLS_BY_KEYWORD_SQL = INSERTED_POSTINGS_CTE.rstrip() + _SQL_LINKS + """,
kw AS (SELECT job_id, substr(keyword, 1, 50) AS keyword FROM inserted),
counts AS (SELECT keyword, skill_name, count(*) AS job_count FROM links JOIN kw USING (job_id)
           WHERE skill_name <> '' GROUP BY 1, 2),
totals AS (SELECT keyword, count(*) AS postings FROM kw GROUP BY 1),
top AS (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY job_count DESC, skill_name) AS rank FROM counts)
SELECT r.keyword, r.rank, r.skill_name, r.job_count, r.job_count / t.postings AS share
FROM top r JOIN totals t ON t.keyword IS NOT DISTINCT FROM r.keyword WHERE r.rank <= 10
"""

SKILLS_BY_LEVEL_SQL = INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip() + _SQL_LINKS + """,
lv AS (SELECT job_id, level FROM fact_levels),
counts AS (SELECT level, skill_name, count(*) AS job_count FROM links JOIN lv USING (job_id)
           WHERE skill_name <> '' GROUP BY 1, 2),
totals AS (SELECT level, count(*) AS postings FROM lv GROUP BY 1),
top AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY job_count DESC, skill_name) AS rank FROM counts)
SELECT r.level, r.rank, r.skill_name, r.job_count, r.job_count / t.postings AS share
FROM top r JOIN totals t USING (level) WHERE r.rank <= 10
"""


COMPANY_ALIASES_SQL = INSERTED_POSTINGS_CTE.rstrip() + f""",
names AS (SELECT company_name FROM ({DIM_COMPANY_SQL})),
posts AS (SELECT CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END AS company_name,
                 count(*) AS n FROM inserted GROUP BY 1),
keyed AS (SELECT company_name, regexp_replace(regexp_replace(regexp_replace(lower(company_name),
                  '{_SQL_WS}*-{_SQL_WS}*$', ''), '{_SQL_WS}+', ' ', 'g'), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS alias_key
          FROM names)
SELECT alias_key, list_sort(list(DISTINCT company_name)) AS variants, CAST(coalesce(sum(n), 0) AS BIGINT) AS postings
FROM keyed LEFT JOIN posts USING (company_name) GROUP BY alias_key HAVING count(DISTINCT company_name) >= 2
"""

SKILL_ALIASES_SQL = INSERTED_POSTINGS_CTE.rstrip() + _SQL_LINKS + f""",
names AS (SELECT skill_name FROM ({DIM_SKILL_SQL})),
mentions AS (SELECT skill_name, count(*) AS n FROM links WHERE skill_name <> '' GROUP BY 1),
keyed AS (SELECT skill_name, regexp_replace(regexp_replace(regexp_replace(skill_name, '^[·\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+', ''),
                  '{_SQL_WS}*-{_SQL_WS}*$', ''), '{_SQL_WS}+', ' ', 'g') AS alias_key FROM names)
SELECT alias_key, list_sort(list(DISTINCT skill_name)) AS variants, CAST(coalesce(sum(n), 0) AS BIGINT) AS mentions
FROM keyed LEFT JOIN mentions USING (skill_name) GROUP BY alias_key HAVING count(DISTINCT skill_name) >= 2
"""

_SQL_DATED_LINKS = INSERTED_POSTINGS_CTE.rstrip() + _SQL_LINKS + f""",
dated AS (SELECT job_id, {_SQL_FULL_DATE} AS full_date FROM inserted),
mentions AS (SELECT l.skill_name, d.full_date FROM links l JOIN dated d USING (job_id) WHERE l.skill_name <> '')"""

SKILL_COOCCURRENCE_SQL = INSERTED_POSTINGS_CTE.rstrip() + _SQL_LINKS + """,
l AS (SELECT * FROM links WHERE skill_name <> ''),
counts AS (SELECT skill_name, count(*) AS cnt FROM l GROUP BY 1),
pairs AS (SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS postings
          FROM l a JOIN l b ON a.job_id = b.job_id AND a.skill_name < b.skill_name GROUP BY 1, 2)
SELECT skill_a, skill_b, postings,
       postings * (SELECT count(*) FROM inserted) / (ca.cnt * cb.cnt) AS lift
FROM pairs JOIN counts ca ON ca.skill_name = skill_a JOIN counts cb ON cb.skill_name = skill_b
WHERE postings >= 5
"""

COMPANY_SKILL_PROFILE_SQL = INSERTED_POSTINGS_CTE.rstrip() + _SQL_LINKS + """,
named AS (SELECT job_id, CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END AS company_name
          FROM inserted),
sizes AS (SELECT company_name, count(*) AS postings FROM named GROUP BY 1 HAVING count(*) >= 5),
counts AS (SELECT n.company_name, l.skill_name, count(*) AS job_count FROM links l JOIN named n USING (job_id)
           WHERE l.skill_name <> '' AND n.company_name IN (SELECT company_name FROM sizes) GROUP BY 1, 2),
top AS (SELECT *, row_number() OVER (PARTITION BY company_name ORDER BY job_count DESC, skill_name) AS rank
        FROM counts)
SELECT company_name, rank, skill_name, job_count, postings FROM top JOIN sizes USING (company_name) WHERE rank <= 5
"""

SKILL_DAILY_TREND_SQL = _SQL_DATED_LINKS + """,
per AS (SELECT skill_name, full_date, count(*) AS job_count FROM mentions GROUP BY 1, 2)
SELECT skill_name, full_date, job_count,
       CAST(sum(job_count) OVER (PARTITION BY skill_name ORDER BY full_date
                                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS moving_7d
FROM per
"""

RISING_SKILLS_SQL = _SQL_DATED_LINKS + """,
split AS (SELECT max(full_date) - 29 AS d FROM dated),
per AS (SELECT skill_name, count(*) FILTER (WHERE full_date < (SELECT d FROM split)) AS before_mentions,
               count(*) FILTER (WHERE full_date >= (SELECT d FROM split)) AS after_mentions FROM mentions GROUP BY 1),
totals AS (SELECT sum(before_mentions) AS b, sum(after_mentions) AS a FROM per)
SELECT skill_name, before_mentions, after_mentions, before_mentions / (SELECT b FROM totals) AS before_share,
       after_mentions / (SELECT a FROM totals) AS after_share,
       after_mentions / (SELECT a FROM totals) - before_mentions / (SELECT b FROM totals) AS change
FROM per WHERE before_mentions >= 20 AND after_mentions >= 20
"""
