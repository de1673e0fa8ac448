"""Envelope files: pretty-printed JSON documents ``{metadata, jobs[]}``.

Files arrive as rows (file_name, stage, written_at, content) of any size. A file's jobs are
taken out as texts, and each is parsed on its own into a VARIANT, which keeps absent members,
explicit nulls and value types apart. So the tolerant reader, the strict loader and the quality
profile all read the same parse, and no file is too large for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .messages import raw_posting_columns, string_items, string_member

STAGING_STRING_FIELDS = ["url", "keyword", "title", "company", "job_type", "location_raw", "location_city",
                         "experience_label", "posted_date_raw", "scraped_at", "cleaned_at"]
STAGING_INT_FIELDS = ["skills_count", "experience_min", "experience_max", "days_ago"]
STAGING_FIELDS = ["url", "keyword", "title", "company", "job_type", "location_raw", "location_city", "skills",
                  "skills_count", "experience_label", "experience_min", "experience_max", "days_ago",
                  "posted_date_raw", "scraped_at", "cleaned_at"]


def parsed(files: DataFrame, stage: str) -> DataFrame:
    """Files of one stage with ``doc``, their document without the jobs (NULL when unreadable),
    and ``jobs``, the list of job texts (NULL when absent or not a list).

    A file is readable if its content is one JSON value and nothing else. A closing item put
    behind it shows this: it must come out as the second of two items. The jobs come from the
    same parse; only what is no object or broken is looked at once more.
    """
    accept_repeated_members(files)
    closed = F.concat(F.lit("["), "content", F.lit(', {"end": 1}]'))
    parts = F.from_json(closed, "array<struct<metadata: string, jobs: array<string>, end: int>>")
    other = F.from_json(F.when(F.col("parts").isNull(), closed), "array<string>")
    whole = ((F.size("parts") == 2) & (F.get("parts", 1)["end"] == 1)) | ((F.size(other) == 2) & (F.get(other, 1) == '{"end":1}'))
    metadata = F.coalesce(F.try_parse_json(F.concat(F.lit('{"metadata": '), "parts.metadata", F.lit("}"))), F.parse_json(F.lit("{}")))
    return (files.filter(F.col("stage") == stage)
            # Later filters on the jobs would parse the content once more for each use. They can't pass an explode.
            .select("file_name", "content", F.explode(F.array(parts)).alias("parts"))
            .select("file_name", F.coalesce(whole, F.lit(False)).alias("readable"), F.get("parts", 0).alias("parts"))
            .select("file_name", F.when(F.col("readable"), metadata).alias("doc"), F.when(F.col("readable"), F.col("parts.jobs")).alias("jobs")))


def accept_repeated_members(df: DataFrame) -> None:
    """Objects with a repeated member keep its last value, whatever the session was set to."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def member(doc: Column | str, name: str) -> Column:
    """A member as a VARIANT: SQL NULL when absent, a variant null when explicitly null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(d, f"$.{name}", "variant")


def unreadable(files: DataFrame, stage: str) -> DataFrame:
    """Side output: files whose content does not parse as JSON."""
    return parsed(files, stage).filter(F.col("doc").isNull()).select("file_name")


def jobs(files: DataFrame, stage: str) -> DataFrame:
    """One row per element of each readable file's jobs list: file_name, position (0-based),
    the file's document and the job as a VARIANT."""
    return (parsed(files, stage).filter(F.col("jobs").isNotNull())
            .select("file_name", "doc", F.posexplode("jobs").alias("position", "text"))
            .select("file_name", "doc", "position", F.try_parse_json("text").alias("job")))


def meta_keyword(doc: Column | str) -> Column:
    return F.try_variant_get(F.col(doc) if isinstance(doc, str) else doc, "$.metadata.keyword", "string")


def scan_raw(files: DataFrame) -> DataFrame:
    """Raw envelope jobs, one row per posting with file, position and metadata keyword."""
    j = jobs(files, "raw")
    return j.select("file_name", F.col("position").cast("int"), meta_keyword("doc").alias("meta_keyword"),
                    *raw_posting_columns(F.col("job")))


def staging_job_columns(job: Column) -> list[Column]:
    cols = {c: string_member(job, c) for c in STAGING_STRING_FIELDS}
    cols.update({c: F.try_variant_get(job, f"$.{c}", "int") for c in STAGING_INT_FIELDS})
    cols["skills"] = string_items(job, "$.skills")
    return [cols[c].alias(c) for c in STAGING_FIELDS]


def scan_staging(files: DataFrame) -> DataFrame:
    """Current staging rows of staging envelopes, read tolerantly.

    Unreadable files count as empty (see ``unreadable``); jobs without an id are dropped;
    for an id listed twice in one file the last occurrence wins entirely.
    """
    j = jobs(files, "staging").select("file_name", "position", string_member(F.col("job"), "job_id").alias("job_id"),
                                      *staging_job_columns(F.col("job")))
    j = j.filter(F.coalesce("job_id", F.lit("")) != "")
    return (j.groupBy("file_name", "job_id")
            .agg(F.max_by(F.struct("position", *STAGING_FIELDS), "position").alias("w"))
            .select("file_name", "job_id", F.col("w.position").cast("int").alias("position"),
                    *[F.col("w")[c].alias(c) for c in STAGING_FIELDS]))


# -- envelope jobs stated in SQL (DuckDB dialect), over ``envelope_files`` ------------------
ENVELOPE_JOBS_CTE = """
WITH f AS (SELECT file_name, stage, content, coalesce(try(json_valid(content)), false) AS readable FROM envelope_files),
raw_jobs AS (SELECT file_name, json_extract_string(content, '$.metadata.keyword') AS meta_keyword,
                    unnest(list_transform(json_extract(content, '$.jobs[*]'),
                                          lambda x, i: {'job': x, 'position': i - 1})) AS j
             FROM f WHERE stage = 'raw' AND readable AND json_type(content, '$.jobs') = 'ARRAY'),
jobs AS (SELECT file_name, meta_keyword, j.job AS job, j.position::INTEGER AS position FROM raw_jobs)"""

SCAN_RAW_SQL = ENVELOPE_JOBS_CTE + """
SELECT file_name, position, meta_keyword, """ + ", ".join(
    f"json_extract_string(job, '$.{c}') AS {c}" for c in ["job_id", "title", "company", "location", "job_type",
                                                            "experience"]) + """,
       CASE WHEN json_type(job, '$.skills') = 'ARRAY'
            THEN list_transform(list_filter(json_extract(job, '$.skills[*]'), lambda x: json_type(x) = 'VARCHAR'),
                                lambda x: json_extract_string(x, '$')) END AS skills,
       """ + ", ".join(f"json_extract_string(job, '$.{c}') AS {c}" for c in ["posted_date", "url", "scraped_at",
                                                                             "keyword"]) + """
FROM jobs
"""

_STAGING_JOBS_CTE = """
WITH f AS (SELECT file_name, stage, content, coalesce(try(json_valid(content)), false) AS readable FROM envelope_files),
st AS (SELECT file_name, content, coalesce(readable AND json_type(content, '$.jobs') = 'ARRAY', false) AS ok
       FROM f WHERE stage = 'staging'),
sj AS (SELECT file_name, unnest(list_transform(json_extract(content, '$.jobs[*]'),
                                               lambda x, i: {'job': x, 'position': i - 1})) AS j FROM st WHERE ok),
jobs AS (SELECT file_name, j.job AS job, j.position::INTEGER AS position,
                json_extract_string(j.job, '$.job_id') AS job_id FROM sj)"""

SCAN_STAGING_SQL = _STAGING_JOBS_CTE + """,
last AS (SELECT *, row_number() OVER (PARTITION BY file_name, job_id ORDER BY position DESC) AS rn
         FROM jobs WHERE coalesce(job_id, '') <> '')
SELECT file_name, job_id, position, """ + ", ".join(
    (f"TRY_CAST(json_extract_string(job, '$.{c}') AS INTEGER) AS {c}" if c in STAGING_INT_FIELDS else
     f"CASE WHEN json_type(job, '$.skills') = 'ARRAY' THEN list_transform(list_filter(json_extract(job, "
     f"'$.skills[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')) END AS skills"
     if c == "skills" else f"json_extract_string(job, '$.{c}') AS {c}") for c in STAGING_FIELDS) + """
FROM last WHERE rn = 1
"""

LOAD_STAGING_FILES_SQL = _STAGING_JOBS_CTE + """,
firsts AS (SELECT job_id, arg_min(file_name, (file_name, position)) AS file_name FROM jobs
           WHERE coalesce(job_id, '') <> '' GROUP BY 1),
ins AS (SELECT file_name, count(*) AS inserted FROM firsts GROUP BY 1),
tot AS (SELECT file_name, count(*) AS n FROM jobs GROUP BY 1)
SELECT file_name, coalesce(inserted, 0) AS inserted, coalesce(n, 0) - coalesce(inserted, 0) AS skipped, NOT ok AS error
FROM st LEFT JOIN tot USING (file_name) LEFT JOIN ins USING (file_name)
"""


def _backfill_sql() -> str:
    from ..operators.cleaning import CLEAN_POSTINGS_SQL
    fields = ["job_id", "title", "company", "location", "job_type", "experience", "posted_date", "url", "scraped_at",
              "keyword"]
    return ENVELOPE_JOBS_CTE + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY file_name, position) AS arrival FROM jobs),
raw_postings AS (SELECT arrival AS seq, """ + ", ".join(f"json_extract_string(job, '$.{c}') AS {c}" for c in fields) + """,
                        CASE WHEN json_type(job, '$.skills') = 'ARRAY'
                             THEN list_transform(list_filter(json_extract(job, '$.skills[*]'),
                                                             lambda x: json_type(x) = 'VARCHAR'),
                                                 lambda x: json_extract_string(x, '$')) END AS skills
                 FROM ranked),
cleaned AS (SELECT * FROM (""" + CLEAN_POSTINGS_SQL.strip() + """)),
routed AS (SELECT *, CASE WHEN keyword = '' THEN 'unknown'
                          ELSE trim(regexp_replace(lower(keyword), '[^a-z0-9]+', '_', 'g'), '_') END AS keyword_slug
           FROM cleaned WHERE job_id <> ''),
last AS (SELECT *, row_number() OVER (PARTITION BY keyword_slug, job_id ORDER BY seq DESC) AS rn,
                min(seq) OVER (PARTITION BY keyword_slug, job_id) AS first_pos FROM routed)
SELECT keyword_slug, job_id, url, keyword, title, company, job_type, location_raw, location_city, skills, skills_count,
       experience_label, experience_min, experience_max, days_ago, posted_date_raw, scraped_at, cleaned_at, first_pos
FROM last WHERE rn = 1
"""


BACKFILL_RAW_TO_STAGING_SQL = _backfill_sql()

SCAN_RAW_CORRUPT_SQL = """
SELECT file_name FROM envelope_files WHERE stage = 'raw' AND NOT coalesce(try(json_valid(content)), false)
"""

SCAN_STAGING_UNREADABLE_SQL = """
SELECT file_name FROM envelope_files WHERE stage = 'staging' AND NOT coalesce(try(json_valid(content)), false)
"""

PUBLISH_RAW_FILES_SQL = f"""
WITH s AS ({SCAN_RAW_SQL.strip()})
SELECT file_name, position, 'postings.raw' AS topic, CASE WHEN coalesce(job_id, '') <> '' THEN encode(job_id) END AS key,
       encode(to_json({{'job_id': job_id, 'title': title, 'company': company, 'location': location,
                       'job_type': job_type, 'experience': experience, 'skills': skills, 'posted_date': posted_date,
                       'url': url, 'scraped_at': scraped_at, 'keyword': keyword,
                       '_source_file': regexp_extract(file_name, '([^/]*)$', 1), '_pipeline_stage': 'raw'}})::VARCHAR)
           AS value
FROM s
"""
