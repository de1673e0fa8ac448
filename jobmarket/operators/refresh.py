"""Brings loaded postings, which keep their first version, up to what staging says now."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to
from ..session import stored
from .merge import upsert_staging
from .warehouse import FACT_WIDTHS, Warehouse, experience_label, normalized_skills

# Columns of a staging row that a refresh takes over; everything else stays as it was loaded.
REFRESHED = ["title", "job_type", "company", "location_city", "location_raw", "experience_label", "experience_min", "experience_max", "skills", "skills_count"]


def as_loaded(row: str) -> dict[str, Column]:
    """What the warehouse holds of a staging row, by the names that the report uses."""
    of = lambda name: F.col(f"{row}.{name}")
    return {
        "company": blank_to(of("company"), "Unknown"),
        "experience": experience_label(of("experience_label")),
        "job_type": F.substring(of("job_type"), 1, FACT_WIDTHS["job_type"]),
        "location": F.struct(blank_to(of("location_city"), "Unknown"), F.coalesce(of("location_raw"), F.lit(""))),
        "skills": F.array_sort(F.coalesce(normalized_skills(of("skills")), F.array().cast("array<string>"))),
        "title": F.substring(of("title"), 1, FACT_WIDTHS["title"]),
    }


def refresh(wh: Warehouse) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables after the refresh, and one report row for each posting that it changes.

    A posting follows its staging row under the keyword slug that it was loaded from. Dimension rows
    are added where a new value needs one; none is removed.
    """
    key = ["keyword_slug", "job_id"]
    state = upsert_staging(wh.log).select(*key, F.struct(*REFRESHED).alias("now"))
    both = stored(wh.inserted.select(*key, F.struct("*").alias("then")).join(state, key), "refreshed-postings")
    kept = [c for c in wh.inserted.columns if c not in REFRESHED]

    after = replace(wh)
    after.inserted = both.select(*[F.col(f"then.{c}") for c in kept], *[F.col(f"now.{c}") for c in REFRESHED]).select(wh.inserted.columns)
    values = ["company", "location_city", "location_raw", "experience_label", "scraped_at", "batch_no"]
    after.offered = wh.versions.select(values).unionByName(after.inserted.select(values))
    tables = after.tables()
    tables["dim_skill"] = wh.dim_skill.drop("batch_no").unionByName(tables["dim_skill"]).dropDuplicates(["skill_id"])

    then, now = as_loaded("then"), as_loaded("now")
    changed = F.array_compact(F.array(*[F.when(~then[name].eqNullSafe(now[name]), name) for name in then]))
    lost = lambda a, b: F.size(F.array_except(a["skills"], b["skills"])).cast("long")
    report = both.select("job_id", changed.alias("changed"), lost(now, then).alias("skills_added"), lost(then, now).alias("skills_removed"))
    return tables, report.filter(F.size("changed") > 0)
