"""Star-schema load from the staging log, as set-based Spark jobs.

The loader is offered, after each batch n, every staging row of each keyword slug that
batch n touched, and it inserts a posting only the first time its ``job_id`` is offered.
Instead of replaying batches one at a time this module derives the same outcome directly:

* A staging key (slug, job_id) is first offered in the batch of its first arrival, holding
  the last version that batch wrote. So the fact row of a ``job_id`` is the minimum, in
  offer order (batch, slug's first seq in that batch, first_seq), over its slugs' first
  versions: one partial aggregate per ``job_id``.
* Every value ever offered is the last version of some (slug, job_id) within some batch, so
  the dimensions are distinct values over those "offered versions".

Surrogate ids are MD5-derived (``functions.keys``), so the fact computes its foreign keys
as expressions; dimension tables are only joined for names after aggregation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import skills as clean_skills
from ..functions.keys import composite_key, surrogate_key
from ..functions.text import DIGITS_FROM, DIGITS_TO, WS, ascii_digits, blank_to, iso_date, iso_instant, strip_ws
from ..session import stored
from .cleaning import CLEANED_FIELDS
from .merge import merge_counts, staging_rows

# The 31 pre-seeded experience labels: (label, min_years, max_years, level). Two of them
# disagree with the threshold rule on purpose: '2 years' is entry and '1-7 years' is mid.
EXPERIENCE_SEEDS = [
    ("Not specified", None, None, "unknown"),
    ("0-1 years", 0, 1, "entry"),
    ("0-2 years", 0, 2, "entry"),
    ("0-3 years", 0, 3, "entry"),
    ("1 years", 1, 1, "entry"),
    ("1-2 years", 1, 2, "entry"),
    ("1-3 years", 1, 3, "entry"),
    ("1+ years", 1, None, "entry"),
    ("2 years", 2, 2, "entry"),
    ("2-3 years", 2, 3, "mid"),
    ("2-4 years", 2, 4, "mid"),
    ("2-5 years", 2, 5, "mid"),
    ("2+ years", 2, None, "mid"),
    ("3 years", 3, 3, "mid"),
    ("3-5 years", 3, 5, "mid"),
    ("3-7 years", 3, 7, "mid"),
    ("3+ years", 3, None, "mid"),
    ("4 years", 4, 4, "mid"),
    ("4-6 years", 4, 6, "mid"),
    ("4+ years", 4, None, "mid"),
    ("5 years", 5, 5, "senior"),
    ("5-7 years", 5, 7, "senior"),
    ("5-10 years", 5, 10, "senior"),
    ("5+ years", 5, None, "senior"),
    ("6 years", 6, 6, "senior"),
    ("6-8 years", 6, 8, "senior"),
    ("6+ years", 6, None, "senior"),
    ("7 years", 7, 7, "senior"),
    ("1-7 years", 1, 7, "mid"),
    ("8+ years", 8, None, "lead"),
    ("10+ years", 10, None, "lead"),
]

# Column widths of the warehouse schema, in characters.
FACT_WIDTHS = {"title": 255, "job_type": 50, "keyword": 50, "posted_date_raw": 100, "location_raw": 255}

DEFAULT_START_DATE = "2026-09-01"
DEFAULT_RUN_ID = "jobmarket-load"
DEFAULT_LOADED_AT = "2027-01-01T00:00:00+00:00"

_FIELDS = [c for c in CLEANED_FIELDS if c != "job_id"]


def experience_label(label: Column | str) -> Column:
    """Label as the loader stores it: blank, 'unknown' or 'not specified' (any case) become
    'Not specified'."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c.isNull() | (c == "") | F.lower(c).isin("unknown", "not specified"), F.lit("Not specified"))
            .otherwise(c))


def parse_experience_label(label: Column | str) -> Column:
    """Struct(min_years, max_years, level) for a label that is not seeded."""
    t = ascii_digits(F.col(label) if isinstance(label, str) else label)
    rng, plus, single = r"([0-9]+)-([0-9]+)", r"([0-9]+)\+", rf"^([0-9]+){WS}*years?$"
    lo = (F.when(t.rlike(rng), F.regexp_extract(t, rng, 1))
          .when(t.rlike(plus), F.regexp_extract(t, plus, 1))
          .when(t.rlike(single), F.regexp_extract(t, single, 1))).try_cast("int")
    hi = (F.when(t.rlike(rng), F.regexp_extract(t, rng, 2))
          .when(t.rlike(plus), F.lit(None))
          .when(t.rlike(single), F.regexp_extract(t, single, 1))).try_cast("int")
    level = (F.when(lo.isNull(), "unknown").when(lo <= 1, "entry").when(lo <= 4, "mid")
             .when(lo <= 7, "senior").otherwise("lead"))
    return F.struct(lo.alias("min_years"), hi.alias("max_years"), level.alias("level"))


def normalized_skills(skills: Column | str) -> Column:
    """Skill names as the skill dimension holds them: stripped, lower-cased, no blanks, each once
    (the staging skill rule)."""
    return clean_skills(skills)


def run_date(batch_no: Column | str, start_date: str) -> Column:
    """The calendar date of run ``batch_no`` (run 1 is ``start_date``)."""
    b = F.col(batch_no) if isinstance(batch_no, str) else batch_no
    return F.date_add(F.lit(start_date).cast("date"), (b - 1).cast("int"))


@dataclass
class Warehouse:
    """Every warehouse table, derived lazily from one staging log.

    A single report reads only the columns that it needs. A job that needs several tables starts
    from ``prepared()``, which writes the inserted and offered rows once.
    """

    log: DataFrame
    start_date: str = DEFAULT_START_DATE
    loaded_at: str = DEFAULT_LOADED_AT
    run_id: str = DEFAULT_RUN_ID

    @property
    def spark(self) -> SparkSession:
        return self.log.sparkSession

    def prepared(self) -> Warehouse:
        """The same warehouse, worked out from the log in one pass and kept in the work folder."""
        ready = replace(self)
        ready.versions = stored(self.versions, "offered-postings")
        ready.slug_order = ready.versions.groupBy("batch_no", "keyword_slug").agg(F.min("min_seq").alias("slug_seq"))
        ready.inserted = stored(ready.inserted, "inserted-postings")
        return ready

    def for_report(self, *fields: str) -> Warehouse:
        """The same warehouse for a report that reads the inserted postings several times but only needs
        ``fields`` of them. They are worked out once; the other fields are null, and dimensions hold
        what inserted postings refer to."""
        ready, columns = replace(self), self.inserted.schema
        used = stored(self.inserted.select("job_id", "batch_no", "keyword_slug", "first_seq", *fields), "reported-postings")
        ready.inserted = used.select(*[F.col(c.name) if c.name in used.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in columns])
        ready.offered = ready.inserted
        return ready

    # -- offers -------------------------------------------------------------------------
    @cached_property
    def slug_order(self) -> DataFrame:
        """Where each slug stands among those of its batch: at its first row."""
        return staging_rows(self.log).groupBy("batch_no", "keyword_slug").agg(F.min("seq").alias("slug_seq"))

    @cached_property
    def versions(self) -> DataFrame:
        """Offered versions: the last row of each (slug, job_id) within each batch.

        Each field is an aggregate of its own, so a table or report that needs two of them
        reads and shuffles only these.
        """
        return (staging_rows(self.log)
                .groupBy("keyword_slug", "job_id", "batch_no")
                .agg(F.min("seq").alias("min_seq"), *[F.max_by(c, "seq").alias(c) for c in _FIELDS]))

    @cached_property
    def inserted(self) -> DataFrame:
        """One row per job_id: the staging row first offered for it (fact_insert_new), with
        the batch that inserted it, its slug and first_seq, and all cleaned fields."""
        return self._first_offered(self.versions)

    def _first_offered(self, versions: DataFrame) -> DataFrame:
        first = (versions.groupBy("keyword_slug", "job_id")
                 .agg(F.min_by("min_seq", "batch_no").alias("first_seq"), F.min("batch_no").alias("first_batch"),
                      *[F.min_by(c, "batch_no").alias(c) for c in _FIELDS])
                 .withColumnRenamed("first_batch", "batch_no"))
        offer = F.struct("batch_no", "slug_seq", "keyword_slug", "first_seq")
        return (first.join(self.slug_order, ["batch_no", "keyword_slug"]).withColumn("offer", offer)
                .groupBy("job_id")
                .agg(F.min("offer").alias("offer"), *[F.min_by(c, "offer").alias(c) for c in _FIELDS])
                .select("job_id", "offer.batch_no", "offer.keyword_slug", "offer.first_seq", *_FIELDS))

    def fact_insert_new(self) -> DataFrame:
        return self.inserted.select("job_id", "batch_no", "keyword_slug", "first_seq", "title", "scraped_at")

    # -- dimensions ----------------------------------------------------------------------
    @cached_property
    def offered(self) -> DataFrame:
        """The rows whose values the dimensions hold, each with its batch."""
        return self.versions

    def _full_date(self, df: DataFrame) -> Column:
        return F.coalesce(iso_date(df["scraped_at"]), run_date(df["batch_no"], self.start_date))

    @cached_property
    def dim_company(self) -> DataFrame:
        return (self.offered.select(blank_to("company", "Unknown").alias("company_name"), "batch_no")
                .groupBy("company_name").agg(F.min("batch_no").alias("batch_no"))
                .select(surrogate_key("company_name").alias("company_id"), "company_name",
                        iso_instant(F.lit(self.loaded_at)).alias("created_at"), "batch_no"))

    @cached_property
    def dim_location(self) -> DataFrame:
        return (self.offered.select(blank_to("location_city", "Unknown").alias("city"),
                                     F.coalesce("location_raw", F.lit("")).alias("location_raw"), "batch_no")
                .groupBy("city", "location_raw").agg(F.min("batch_no").alias("batch_no"))
                .select(surrogate_key(composite_key("city", "location_raw")).alias("location_id"),
                        "city", "location_raw", F.lit("Egypt").alias("country"), "batch_no"))

    def experience_seeds(self) -> DataFrame:
        return self.spark.createDataFrame(EXPERIENCE_SEEDS, "label string, min_years int, max_years int, level string")

    @cached_property
    def dim_experience(self) -> DataFrame:
        seeds = self.experience_seeds()
        offered = (self.offered.select(experience_label("experience_label").alias("label"), "batch_no")
                   .groupBy("label").agg(F.min("batch_no").alias("batch_no")))
        # The seed table is a fixed 31 rows, so broadcasting it is size-safe.
        derived = (offered.join(F.broadcast(seeds.select("label")), "label", "left_anti")
                   .select("label", parse_experience_label("label").alias("p"), "batch_no")
                   .select("label", "p.min_years", "p.max_years", "p.level", "batch_no"))
        seeded = seeds.withColumn("batch_no", F.lit(0))
        return (seeded.unionByName(derived)
                .select(surrogate_key("label").alias("experience_id"), "label", "min_years", "max_years",
                        "level", "batch_no"))

    @cached_property
    def dim_date(self) -> DataFrame:
        v = self.offered
        days = (v.select(self._full_date(v).alias("full_date"), "batch_no")
                .groupBy("full_date").agg(F.min("batch_no").alias("batch_no")))
        d = F.col("full_date")
        return days.select(
            surrogate_key(F.date_format(d, "yyyy-MM-dd")).alias("date_id"), d.alias("full_date"),
            F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"), F.weekofyear(d).alias("week"),
            F.dayofmonth(d).alias("day_of_month"), F.weekday(d).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"), (F.weekday(d) >= 5).alias("is_weekend"),
            "batch_no")

    @cached_property
    def skill_links(self) -> DataFrame:
        """(posting_id, skill_name, batch_no): each inserted posting's distinct skills."""
        return (self.inserted
                .select(surrogate_key("job_id").alias("posting_id"), "batch_no",
                        F.explode(normalized_skills("skills")).alias("skill_name")))

    @cached_property
    def dim_skill(self) -> DataFrame:
        return (self.skill_links.groupBy("skill_name").agg(F.min("batch_no").alias("batch_no"))
                .select(surrogate_key("skill_name").alias("skill_id"), "skill_name",
                        F.lit(None).cast("string").alias("category"), "batch_no"))

    @cached_property
    def bridge(self) -> DataFrame:
        return self.skill_links.select("posting_id", surrogate_key("skill_name").alias("skill_id"), "batch_no")

    # -- fact ----------------------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        i = self.inserted
        city = blank_to("location_city", "Unknown")
        loc_raw = F.coalesce("location_raw", F.lit(""))
        return i.select(
            surrogate_key("job_id").alias("posting_id"), "job_id",
            surrogate_key(blank_to("company", "Unknown")).alias("company_id"),
            surrogate_key(composite_key(city, loc_raw)).alias("location_id"),
            surrogate_key(experience_label("experience_label")).alias("experience_id"),
            surrogate_key(F.date_format(self._full_date(i), "yyyy-MM-dd")).alias("scraped_date_id"),
            *[F.substring(c, 1, n).alias(c) for c, n in FACT_WIDTHS.items() if c in ("title", "job_type", "keyword")],
            "skills_count", "days_ago", "url",
            F.substring("posted_date_raw", 1, FACT_WIDTHS["posted_date_raw"]).alias("posted_date_raw"),
            F.substring("location_raw", 1, FACT_WIDTHS["location_raw"]).alias("location_raw"),
            iso_instant("scraped_at").alias("scraped_at"), iso_instant("cleaned_at").alias("cleaned_at"),
            iso_instant(F.lit(self.loaded_at)).alias("loaded_at"), F.lit(self.run_id).alias("pipeline_run_id"),
            "batch_no")

    # -- reports -------------------------------------------------------------------------
    def load_report(self) -> DataFrame:
        """Inserted and skipped postings per (batch_no, keyword_slug) offered.

        A slug offered in batch n offers its whole state, i.e. the running total of distinct
        ids under it; what was not inserted there was skipped.
        """
        inserted = (self.inserted.groupBy("batch_no", "keyword_slug")
                    .agg(F.count(F.lit(1)).alias("inserted")))
        return (merge_counts(self.log).join(inserted, ["batch_no", "keyword_slug"], "left")
                .select("batch_no", "keyword_slug",
                        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                        (F.col("total") - F.coalesce("inserted", F.lit(0))).cast("long").alias("skipped")))

    def inserted_by(self, batch_no: int) -> DataFrame:
        """The postings that one run inserted, with the slug they came from and their skill links."""
        return self.inserted.filter(F.col("batch_no") == batch_no).select(
            "job_id", surrogate_key("job_id").alias("posting_id"), "keyword_slug",
            F.greatest(F.size(normalized_skills("skills")), F.lit(0)).cast("long").alias("skill_links"))

    def without_run(self, batch_no: int) -> dict[str, DataFrame]:
        """The fact and bridge tables as they are when the rows of one run are taken out."""
        return {name: rows.filter(F.col("batch_no") != batch_no).drop("batch_no")
                for name, rows in (("fact_job_postings", self.fact), ("bridge_job_skill", self.bridge))}

    def surrogate_keys(self) -> DataFrame:
        parts = [
            self.dim_company.select(F.lit("company").alias("entity"), F.col("company_name").alias("natural_key"),
                                    F.col("company_id").alias("id")),
            self.dim_location.select(F.lit("location"), composite_key("city", "location_raw"), "location_id"),
            self.dim_experience.select(F.lit("experience"), "label", "experience_id"),
            self.dim_skill.select(F.lit("skill"), "skill_name", "skill_id"),
            self.dim_date.select(F.lit("date"), F.date_format("full_date", "yyyy-MM-dd"), "date_id"),
            self.fact.select(F.lit("posting"), "job_id", "posting_id"),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out

    def key_collisions(self) -> DataFrame:
        """(entity, id, keys) for ids shared by two natural keys of one entity."""
        return (self.surrogate_keys().groupBy("entity", "id")
                .agg(F.count_distinct("natural_key").alias("keys"))
                .filter(F.col("keys") > 1))

    def tables(self) -> dict[str, DataFrame]:
        """The seven tables with their warehouse columns (no internal batch column)."""
        return {
            "dim_date": self.dim_date.drop("batch_no"),
            "dim_company": self.dim_company.drop("batch_no"),
            "dim_location": self.dim_location.drop("batch_no"),
            "dim_experience": self.dim_experience.drop("batch_no"),
            "dim_skill": self.dim_skill.drop("batch_no"),
            "fact_job_postings": self.fact.drop("batch_no"),
            "bridge_job_skill": self.bridge.drop("batch_no"),
        }


# -- constraint checks ------------------------------------------------------------------
# NOT NULL columns of the warehouse schema (surrogate ids are generated, never offered NULL).
NOT_NULL = {
    "dim_date": ["full_date", "year", "quarter", "month", "month_name", "week", "day_of_month", "day_of_week",
                 "day_name", "is_weekend"],
    "dim_company": ["company_name"],
    "dim_location": ["city"],
    "dim_experience": ["label"],
    "dim_skill": ["skill_name"],
    "fact_job_postings": ["job_id", "title"],
    "bridge_job_skill": ["posting_id", "skill_id"],
}
UNIQUE = {
    "dim_date": ["full_date"], "dim_company": ["company_name"], "dim_location": ["city", "location_raw"],
    "dim_experience": ["label"], "dim_skill": ["skill_name"], "fact_job_postings": ["job_id"],
    "bridge_job_skill": ["posting_id", "skill_id"],
}
WIDTH = {
    "fact_job_postings": {"title": 255, "location_raw": 255, "posted_date_raw": 100, "pipeline_run_id": 100,
                          "job_type": 50, "keyword": 50},
    "dim_company": {"company_name": 255},
    "dim_location": {"location_raw": 255, "city": 100},
    "dim_experience": {"label": 100},
    "dim_skill": {"skill_name": 100},
    "dim_date": {"month_name": 10, "day_name": 10},
}
RANGE = {"fact_job_postings": {"skills_count": (-32768, 32767), "days_ago": (-32768, 32767)}}
FOREIGN = {
    "fact_job_postings": [("company_id", "dim_company", "company_id"), ("location_id", "dim_location", "location_id"),
                          ("experience_id", "dim_experience", "experience_id"),
                          ("scraped_date_id", "dim_date", "date_id")],
    "bridge_job_skill": [("posting_id", "fact_job_postings", "posting_id"), ("skill_id", "dim_skill", "skill_id")],
}


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) with the number of offending rows, zeros included.

    Column checks for a table run as one aggregate; uniqueness counts rows of keys that occur
    more than once; foreign keys count child rows with no parent (anti join).
    """
    out = []
    for name, df in tables.items():
        checks = []
        for c in NOT_NULL.get(name, []):
            checks.append((f"not_null:{c}", F.count_if(F.col(c).isNull())))
        for c, n in WIDTH.get(name, {}).items():
            checks.append((f"width:{c}", F.count_if(F.char_length(c) > n)))
        for c, (lo, hi) in RANGE.get(name, {}).items():
            checks.append((f"range:{c}", F.count_if((F.col(c) < lo) | (F.col(c) > hi))))
        agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"c{i}") for i, (_, e) in enumerate(checks)])
        stack = ", ".join(f"'{chk}', c{i}" for i, (chk, _) in enumerate(checks))
        out.append(agg.selectExpr(f"'{name}' as table_name", f"stack({len(checks)}, {stack}) as (check, violations)"))
        key = UNIQUE[name]
        dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
        out.append(dup.select(F.lit(name).alias("table_name"), F.lit("unique:" + "+".join(key)).alias("check"),
                              "violations"))
        for c, parent, pc in FOREIGN.get(name, []):
            orphans = (df.select(c).join(tables[parent].select(F.col(pc).alias(c)), c, "left_anti")
                       .agg(F.count(F.lit(1)).cast("long").alias("violations")))
            out.append(orphans.select(F.lit(name).alias("table_name"), F.lit(f"fk:{c}").alias("check"),
                                      "violations"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


# The loader's insertion rule stated in SQL (DuckDB dialect), over ``staged_postings``: the
# last version of each (slug, job_id) per batch, the first batch's version per key, and the
# first of those per job_id in offer order (batch, slug's first seq in it, first_seq).
INSERTED_POSTINGS_CTE = """
WITH r AS (SELECT * FROM staged_postings WHERE coalesce(job_id, '') <> ''),
v AS (SELECT *, min(seq) OVER (PARTITION BY keyword_slug, job_id, batch_no) AS min_seq,
             row_number() OVER (PARTITION BY keyword_slug, job_id, batch_no ORDER BY seq DESC) AS rn FROM r),
firsts AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY batch_no) AS k
           FROM v WHERE rn = 1),
slug_order AS (SELECT batch_no, keyword_slug, min(seq) AS slug_seq FROM r GROUP BY 1, 2),
ranked AS (SELECT f.*, row_number() OVER (PARTITION BY f.job_id
                                           ORDER BY f.batch_no, o.slug_seq, f.keyword_slug, f.min_seq) AS w
           FROM firsts f JOIN slug_order o USING (batch_no, keyword_slug) WHERE f.k = 1),
inserted AS (SELECT * FROM ranked WHERE w = 1)
"""

FACT_INSERT_NEW_SQL = INSERTED_POSTINGS_CTE + """
SELECT job_id, batch_no, keyword_slug, min_seq AS first_seq, title, scraped_at FROM inserted
"""


def _sql_value(v) -> str:
    return "NULL" if v is None else (str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'")


def experience_dimension_sql() -> str:
    """The experience dimension in SQL: the seed rows (from ``EXPERIENCE_SEEDS``) plus every
    offered label that is not seeded, parsed by the same rules as ``parse_experience_label``."""
    seeds = ", ".join("(" + ", ".join(_sql_value(v) for v in row) + ")" for row in EXPERIENCE_SEEDS)
    ws = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]"
    t = f"translate(label, '{DIGITS_FROM}', '{DIGITS_TO}')"
    rng, plus, single = r"([0-9]+)-([0-9]+)", r"([0-9]+)\+", f"^([0-9]+){ws}*years?$"
    lo = (f"TRY_CAST(CASE WHEN regexp_matches({t}, '{rng}') THEN regexp_extract({t}, '{rng}', 1) "
          f"WHEN regexp_matches({t}, '{plus}') THEN regexp_extract({t}, '{plus}', 1) "
          f"WHEN regexp_matches({t}, '{single}') THEN regexp_extract({t}, '{single}', 1) END AS INTEGER)")
    hi = (f"TRY_CAST(CASE WHEN regexp_matches({t}, '{rng}') THEN regexp_extract({t}, '{rng}', 2) "
          f"WHEN regexp_matches({t}, '{plus}') THEN NULL "
          f"WHEN regexp_matches({t}, '{single}') THEN regexp_extract({t}, '{single}', 1) END AS INTEGER)")
    return f""",
seeds AS (SELECT * FROM (VALUES {seeds}) s(label, min_years, max_years, level)),
offered_labels AS (SELECT DISTINCT {SQL_EXPERIENCE_LABEL.format(c="experience_label")} AS label FROM v WHERE rn = 1),
parsed_labels AS (SELECT label, {lo} AS min_years, {hi} AS max_years FROM offered_labels
                  WHERE label NOT IN (SELECT label FROM seeds)),
dim_experience AS (SELECT * FROM seeds UNION ALL
                   SELECT label, min_years, max_years,
                          CASE WHEN min_years IS NULL THEN 'unknown' WHEN min_years <= 1 THEN 'entry'
                               WHEN min_years <= 4 THEN 'mid' WHEN min_years <= 7 THEN 'senior' ELSE 'lead' END
                   FROM parsed_labels),
fact_levels AS (SELECT i.*, e.level, e.label, e.min_years FROM inserted i
                JOIN dim_experience e ON e.label = {SQL_EXPERIENCE_LABEL.format(c="i.experience_label")})
"""


SQL_EXPERIENCE_LABEL = ("CASE WHEN {c} IS NULL OR {c} = '' OR lower({c}) IN ('unknown', 'not specified') "
                        "THEN 'Not specified' ELSE {c} END")


@dataclass
class BatchLoad(Warehouse):
    """Staging batches loaded on top of an existing warehouse, without reading history.

    A posting can only be inserted by a staging key that is new in its batch: an older key was
    offered when it first arrived, so its job_id is in the fact already, inserted or skipped.
    The load therefore needs only the batches' own rows (``log``), the keys staged before them
    (``known_keys``: keyword_slug, job_id) and the job_ids already in the fact
    (``loaded_ids``). Dimension rows are the batches' values; the writer keeps those not
    yet committed. ``batch_no`` is the first of the batches.
    """

    batch_no: int = 0
    known_keys: DataFrame | None = None
    loaded_ids: DataFrame | None = None

    @cached_property
    def inserted(self) -> DataFrame:
        new = self.versions.join(self.known_keys, ["keyword_slug", "job_id"], "left_anti")
        return self._first_offered(new).join(self.loaded_ids, "job_id", "left_anti")

    def load_report(self) -> DataFrame:
        """Inserted and skipped per slug of the batch; a slug offers all its staged keys."""
        batch_keys = staging_rows(self.log).select("keyword_slug", "job_id").distinct()
        slugs = batch_keys.select("keyword_slug").distinct()
        before = (self.known_keys.join(slugs, "keyword_slug", "left_semi").groupBy("keyword_slug")
                  .agg(F.count(F.lit(1)).alias("known")))
        added = (batch_keys.join(self.known_keys, ["keyword_slug", "job_id"], "left_anti").groupBy("keyword_slug")
                 .agg(F.count(F.lit(1)).alias("added")))
        inserted = self.inserted.groupBy("keyword_slug").agg(F.count(F.lit(1)).alias("inserted"))
        total = F.coalesce("known", F.lit(0)) + F.coalesce("added", F.lit(0))
        return (slugs.join(before, "keyword_slug", "left").join(added, "keyword_slug", "left")
                .join(inserted, "keyword_slug", "left")
                .select(F.lit(self.batch_no).alias("batch_no"), "keyword_slug",
                        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                        (total - F.coalesce("inserted", F.lit(0))).cast("long").alias("skipped")))

_SQL_ID = "CAST(('0x' || substr(md5({k}), 1, 15)) AS BIGINT)"
_SQL_OFFERED = INSERTED_POSTINGS_CTE.rstrip() + """,
offered AS (SELECT * FROM v WHERE rn = 1)"""

DIM_COMPANY_SQL = _SQL_OFFERED + f"""
SELECT {_SQL_ID.format(k="company_name")} AS company_id, company_name
FROM (SELECT DISTINCT CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END AS company_name
      FROM offered)
"""

DIM_LOCATION_SQL = _SQL_OFFERED + f"""
SELECT {_SQL_ID.format(k="city || chr(31) || location_raw")} AS location_id, city, location_raw, 'Egypt' AS country
FROM (SELECT DISTINCT CASE WHEN coalesce(location_city, '') = '' THEN 'Unknown' ELSE location_city END AS city,
                      coalesce(location_raw, '') AS location_raw FROM offered)
"""

_SQL_WS = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]"
_SQL_SKILL_LINKS = INSERTED_POSTINGS_CTE.rstrip() + f""",
links AS (SELECT DISTINCT job_id, lower(regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS skill_name
          FROM (SELECT job_id, unnest(skills) AS s FROM inserted)
          WHERE lower(regexp_replace(s, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) <> '')"""

DIM_SKILL_SQL = _SQL_SKILL_LINKS + f"""
SELECT {_SQL_ID.format(k="skill_name")} AS skill_id, skill_name, NULL::VARCHAR AS category
FROM (SELECT DISTINCT skill_name FROM links)
"""

BRIDGE_JOB_SKILL_SQL = _SQL_SKILL_LINKS + f"""
SELECT {_SQL_ID.format(k="job_id")} AS posting_id, {_SQL_ID.format(k="skill_name")} AS skill_id FROM links
"""

# Postings that the latest run inserted.
ROLLBACK_RUN_SQL = _SQL_SKILL_LINKS + f"""
SELECT job_id, {_SQL_ID.format(k="job_id")} AS posting_id, keyword_slug,
       (SELECT count(*) FROM links WHERE links.job_id = inserted.job_id) AS skill_links
FROM inserted WHERE batch_no = (SELECT max(batch_no) FROM staged_postings)
"""

_SQL_ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")

DIM_DATE_SQL = _SQL_OFFERED + f"""
, days AS (SELECT DISTINCT coalesce(CASE WHEN regexp_full_match(scraped_at, '{_SQL_ISO}')
                                         THEN try_cast(left(scraped_at, 10) AS DATE) END,
                                    DATE '2026-09-01' + (batch_no - 1)) AS full_date FROM offered)
SELECT {_SQL_ID.format(k="strftime(full_date, '%Y-%m-%d')")} AS date_id, full_date, year(full_date) AS year,
       quarter(full_date) AS quarter, month(full_date) AS month, monthname(full_date) AS month_name,
       weekofyear(full_date) AS week, day(full_date) AS day_of_month, isodow(full_date) - 1 AS day_of_week,
       dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM days
"""

_SQL_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                r"(Z|[+-][0-9]{2}:?[0-9]{2})$")


def _sql_instant(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_SQL_INSTANT}') THEN timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) END"


FACT_ROWS_SQL = INSERTED_POSTINGS_CTE + f"""
SELECT {_SQL_ID.format(k="job_id")} AS posting_id, job_id,
       {_SQL_ID.format(k="CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END")} AS company_id,
       {_SQL_ID.format(k="CASE WHEN coalesce(location_city, '') = '' THEN 'Unknown' ELSE location_city END "
                         "|| chr(31) || coalesce(location_raw, '')")} AS location_id,
       {_SQL_ID.format(k=SQL_EXPERIENCE_LABEL.format(c="experience_label"))} AS experience_id,
       {_SQL_ID.format(k="strftime(coalesce(CASE WHEN regexp_full_match(scraped_at, '" + _SQL_ISO + "') "
                         "THEN try_cast(left(scraped_at, 10) AS DATE) END, DATE '2026-09-01' + (batch_no - 1)), "
                         "'%Y-%m-%d')")} AS scraped_date_id,
       substr(title, 1, 255) AS title, substr(job_type, 1, 50) AS job_type, substr(keyword, 1, 50) AS keyword,
       skills_count, days_ago, url, substr(posted_date_raw, 1, 100) AS posted_date_raw,
       substr(location_raw, 1, 255) AS location_raw, {_sql_instant("scraped_at")} AS scraped_at,
       {_sql_instant("cleaned_at")} AS cleaned_at, TIMESTAMP '2027-01-01 00:00:00' AS loaded_at,
       'jobmarket-load' AS pipeline_run_id
FROM inserted
"""

LOAD_WAREHOUSE_SQL = INSERTED_POSTINGS_CTE.rstrip() + """,
keys AS (SELECT keyword_slug, job_id, min(batch_no) AS fb FROM r GROUP BY 1, 2),
per_batch AS (SELECT DISTINCT batch_no, keyword_slug FROM r),
totals AS (SELECT p.batch_no, p.keyword_slug, count(k.job_id) AS total FROM per_batch p
           LEFT JOIN keys k ON k.keyword_slug = p.keyword_slug AND k.fb <= p.batch_no GROUP BY 1, 2),
ins AS (SELECT batch_no, keyword_slug, count(*) AS inserted FROM inserted GROUP BY 1, 2)
SELECT t.batch_no, t.keyword_slug, coalesce(inserted, 0) AS inserted, total - coalesce(inserted, 0) AS skipped
FROM totals t LEFT JOIN ins USING (batch_no, keyword_slug)
"""

SURROGATE_KEYS_SQL = f"""
SELECT 'company' AS entity, company_name AS natural_key, company_id AS id FROM ({DIM_COMPANY_SQL})
UNION ALL SELECT 'location', city || chr(31) || location_raw, location_id FROM ({DIM_LOCATION_SQL})
UNION ALL SELECT 'skill', skill_name, skill_id FROM ({DIM_SKILL_SQL})
UNION ALL SELECT 'date', strftime(full_date, '%Y-%m-%d'), date_id FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'posting', job_id, posting_id FROM ({FACT_ROWS_SQL})
UNION ALL SELECT 'experience', label, {_SQL_ID.format(k="label")} FROM (
    {INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip()} SELECT label FROM dim_experience)
"""

SURROGATE_KEY_COLLISIONS_SQL = f"""
SELECT entity, id, count(DISTINCT natural_key) AS keys FROM ({SURROGATE_KEYS_SQL})
GROUP BY entity, id HAVING count(DISTINCT natural_key) > 1
"""


def _check_constraints_sql() -> str:
    """The constraint checks in SQL, generated from the same check tables as ``check_constraints``."""
    experience = INSERTED_POSTINGS_CTE.rstrip() + experience_dimension_sql().rstrip() + """
SELECT CAST(('0x' || substr(md5(label), 1, 15)) AS BIGINT) AS experience_id, label, min_years, max_years, level
FROM dim_experience"""
    tables = {"dim_date": DIM_DATE_SQL, "dim_company": DIM_COMPANY_SQL, "dim_location": DIM_LOCATION_SQL,
              "dim_experience": experience, "dim_skill": DIM_SKILL_SQL, "fact_job_postings": FACT_ROWS_SQL,
              "bridge_job_skill": BRIDGE_JOB_SKILL_SQL}
    parts = []
    for name, sql in tables.items():
        src = f"({sql})"
        for c in NOT_NULL.get(name, []):
            parts.append(f"SELECT '{name}' AS table_name, 'not_null:{c}' AS check, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {src}")
        for c, n in WIDTH.get(name, {}).items():
            parts.append(f"SELECT '{name}', 'width:{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {src}")
        for c, (lo, hi) in RANGE.get(name, {}).items():
            parts.append(f"SELECT '{name}', 'range:{c}', count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) FROM {src}")
        key = ", ".join(UNIQUE[name])
        parts.append(f"SELECT '{name}', 'unique:{'+'.join(UNIQUE[name])}', "
                     f"coalesce(sum(n), 0) FROM (SELECT {key}, count(*) AS n FROM {src} GROUP BY {key} HAVING count(*) > 1)")
        for c, parent, pc in FOREIGN.get(name, []):
            parts.append(f"SELECT '{name}', 'fk:{c}', count(*) FROM {src} child WHERE NOT EXISTS "
                         f"(SELECT 1 FROM ({tables[parent]}) p WHERE p.{pc} = child.{c})")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()
