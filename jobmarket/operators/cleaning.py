"""Cleaning and routing of scraped postings: one projection over the postings table.

All rules are native expressions (see ``jobmarket.functions.cleaning``), so a whole
cleaning pass is one narrow stage fused into the scan by whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as rules
from ..functions.text import blank_to, keyword_slug, strip_ws

RAW_FIELDS = ["job_id", "title", "company", "location", "job_type", "experience", "skills",
              "posted_date", "url", "scraped_at", "keyword"]

CLEANED_FIELDS = ["job_id", "url", "keyword", "title", "company", "job_type", "location_raw",
                  "location_city", "skills", "skills_count", "experience_label", "experience_min",
                  "experience_max", "days_ago", "posted_date_raw", "scraped_at", "cleaned_at"]


def cleaned_columns(cleaned_at: str) -> list[Column]:
    """The 17 cleaned staging fields of a raw posting, in staging order.

    Identity and text fields are copied unstripped with NULL as ''; title is stripped;
    company and job_type default to 'Unknown' before stripping, so a company of only spaces
    becomes ''. ``cleaned_at`` is the run clock as ISO-8601 text.
    """
    exp = rules.experience("experience")
    skills = rules.skills("skills")
    return [
        F.coalesce("job_id", F.lit("")).alias("job_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("keyword", F.lit("")).alias("keyword"),
        strip_ws(F.coalesce("title", F.lit(""))).alias("title"),
        strip_ws(blank_to("company", "Unknown")).alias("company"),
        strip_ws(blank_to("job_type", "Unknown")).alias("job_type"),
        F.coalesce("location", F.lit("")).alias("location_raw"),
        rules.location_city("location").alias("location_city"),
        skills.alias("skills"),
        F.size(skills).alias("skills_count"),
        exp["experience_label"].alias("experience_label"),
        exp["experience_min"].alias("experience_min"),
        exp["experience_max"].alias("experience_max"),
        rules.days_ago("posted_date").alias("days_ago"),
        F.coalesce("posted_date", F.lit("")).alias("posted_date_raw"),
        F.coalesce("scraped_at", F.lit("")).alias("scraped_at"),
        F.lit(cleaned_at).alias("cleaned_at"),
    ]


def clean_postings(raw: DataFrame, cleaned_at: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Project raw postings into the cleaned staging fields, keeping ``keep`` columns first."""
    return raw.select(*[F.col(c) for c in keep], *cleaned_columns(cleaned_at))


def route_by_keyword(cleaned: DataFrame) -> DataFrame:
    """Add the keyword slug and drop postings without an id."""
    return (cleaned.filter(F.coalesce(F.col("job_id"), F.lit("")) != "")
            .withColumn("keyword_slug", keyword_slug("keyword")))


def normalize_locations(raw: DataFrame) -> DataFrame:
    return raw.select("seq", "location", rules.location_city("location").alias("location_city"))


def normalize_experience(raw: DataFrame) -> DataFrame:
    exp = rules.experience("experience")
    return raw.select("seq", exp["experience_min"].alias("experience_min"),
                      exp["experience_max"].alias("experience_max"),
                      exp["experience_label"].alias("experience_label"))


def normalize_skills(raw: DataFrame) -> DataFrame:
    skills = rules.skills("skills")
    return raw.select("seq", skills.alias("skills"), F.size(skills).alias("skills_count"))


def derive_posting_age(raw: DataFrame) -> DataFrame:
    return raw.select("seq", rules.days_ago("posted_date").alias("days_ago"))


# -- the same rules stated in SQL (DuckDB dialect), over ``raw_postings`` ------------------
def _cleaning_sql() -> dict[str, str]:
    from ..functions.text import DIGITS_FROM, DIGITS_TO
    ws = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]"

    def strip(c: str) -> str:
        return f"regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"

    def digits(c: str) -> str:
        return f"translate({c}, '{DIGITS_FROM}', '{DIGITS_TO}')"

    rng, plus, single = f"([0-9]+){ws}*-{ws}*([0-9]+)", r"([0-9]+)\+", "([0-9]+)"
    age = f"([0-9]+){ws}*(day|week|month|hour)"
    segments = f"string_split_regex(s, '{ws}*,{ws}*')"
    kept = f"list_filter({segments}, lambda x: lower(x) <> 'egypt')"
    unspecified = "experience IS NULL OR experience = '' OR lower(experience) IN ('not specified', 'unknown')"

    def num(group, pattern):
        return f"TRY_CAST(regexp_extract(x, '{pattern}', {group}) AS INTEGER)"

    return {
        "normalize_locations": f"""
WITH t AS (SELECT seq, location, {strip("location")} AS s FROM raw_postings)
SELECT seq, location,
       CASE WHEN location IS NULL OR location = '' OR lower(location) = 'unknown' THEN 'Unknown'
            WHEN starts_with(lower(s), 'remote') THEN 'Remote'
            WHEN len({kept}) > 0 THEN {kept}[-1]
            ELSE s END AS location_city
FROM t""",
        "normalize_experience": f"""
WITH t AS (SELECT seq, experience, {digits("experience")} AS x FROM raw_postings)
SELECT seq,
       CASE WHEN {unspecified} THEN NULL WHEN regexp_matches(x, '{rng}') THEN {num(1, rng)}
            WHEN regexp_matches(x, '{plus}') THEN {num(1, plus)} WHEN regexp_matches(x, '{single}') THEN {num(1, single)}
       END AS experience_min,
       CASE WHEN {unspecified} THEN NULL WHEN regexp_matches(x, '{rng}') THEN {num(2, rng)}
            WHEN regexp_matches(x, '{plus}') THEN NULL WHEN regexp_matches(x, '{single}') THEN {num(1, single)}
       END AS experience_max,
       CASE WHEN {unspecified} THEN 'Not specified'
            WHEN regexp_matches(x, '{rng}') THEN {num(1, rng)}::VARCHAR || '-' || {num(2, rng)}::VARCHAR || ' years'
            WHEN regexp_matches(x, '{plus}') THEN {num(1, plus)}::VARCHAR || '+ years'
            WHEN regexp_matches(x, '{single}') THEN {num(1, single)}::VARCHAR || ' years'
            ELSE experience END AS experience_label
FROM t""",
        "normalize_skills": f"""
WITH t AS (SELECT seq, list_filter(list_transform(coalesce(skills, []::VARCHAR[]),
                                                  lambda x: lower({strip("x")})),
                                   lambda x: x IS NOT NULL AND x <> '') AS l FROM raw_postings),
d AS (SELECT seq, list_filter(l, lambda x, i: list_position(l, x) = i) AS skills FROM t)
SELECT seq, skills, len(skills)::INTEGER AS skills_count FROM d""",
        "derive_posting_age": f"""
WITH t AS (SELECT seq, {digits("lower(posted_date)")} AS x FROM raw_postings)
SELECT seq, CASE WHEN regexp_matches(x, '{age}') THEN {num(1, age)} *
                      CASE regexp_extract(x, '{age}', 2) WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30
                      ELSE 0 END END AS days_ago
FROM t""",
        "route_by_keyword": """
SELECT seq, CASE WHEN coalesce(keyword, '') = '' THEN 'unknown'
                 ELSE trim(regexp_replace(lower(keyword), '[^a-z0-9]+', '_', 'g'), '_') END AS keyword_slug, job_id
FROM raw_postings WHERE coalesce(job_id, '') <> ''""",
    }


CLEANING_SQL = _cleaning_sql()
NORMALIZE_LOCATIONS_SQL = CLEANING_SQL["normalize_locations"]
NORMALIZE_EXPERIENCE_SQL = CLEANING_SQL["normalize_experience"]
NORMALIZE_SKILLS_SQL = CLEANING_SQL["normalize_skills"]
DERIVE_POSTING_AGE_SQL = CLEANING_SQL["derive_posting_age"]
ROUTE_BY_KEYWORD_SQL = CLEANING_SQL["route_by_keyword"]

CLEAN_POSTINGS_SQL = f"""
WITH l AS ({NORMALIZE_LOCATIONS_SQL}), e AS ({NORMALIZE_EXPERIENCE_SQL}), k AS ({NORMALIZE_SKILLS_SQL}),
a AS ({DERIVE_POSTING_AGE_SQL})
SELECT r.seq, coalesce(job_id, '') AS job_id, coalesce(url, '') AS url, coalesce(keyword, '') AS keyword,
       regexp_replace(coalesce(title, ''), '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+$', '', 'g') AS title,
       regexp_replace(CASE WHEN coalesce(company, '') = '' THEN 'Unknown' ELSE company END,
                      '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+$', '', 'g') AS company,
       regexp_replace(CASE WHEN coalesce(job_type, '') = '' THEN 'Unknown' ELSE job_type END,
                      '^[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1c}}-\\x{{1f}}\\x{{0b}}]+$', '', 'g') AS job_type,
       coalesce(r.location, '') AS location_raw, l.location_city, k.skills, k.skills_count, e.experience_label,
       e.experience_min, e.experience_max, a.days_ago, coalesce(posted_date, '') AS posted_date_raw,
       coalesce(scraped_at, '') AS scraped_at, '2027-01-01T00:00:00+00:00' AS cleaned_at
FROM raw_postings r JOIN l USING (seq) JOIN e USING (seq) JOIN k USING (seq) JOIN a USING (seq)
"""
