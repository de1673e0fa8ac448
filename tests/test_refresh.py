"""Refreshing loaded postings, against the staging state read row by row."""

from __future__ import annotations

from jobmarket.operators.merge import upsert_staging
from jobmarket.operators.refresh import refresh
from jobmarket.operators.warehouse import Warehouse
from jobmarket.plans import inputs


def test_changed_postings_follow_staging(spark, small_dir):
    before = Warehouse(inputs.staged_postings(spark, small_dir)).prepared()
    tables, report = refresh(before)
    skills = lambda row: {s.strip().lower() for s in row.skills if s.strip()}
    held = lambda row: {"company": row.company or "Unknown", "experience": row.experience_label, "job_type": row.job_type[:50],
                        "location": (row.location_city or "Unknown", row.location_raw or ""), "skills": skills(row), "title": row.title[:255]}
    state = {(row.keyword_slug, row.job_id): row for row in upsert_staging(before.log).collect()}
    expected = {}
    for row in before.inserted.collect():
        now = state[row.keyword_slug, row.job_id]
        changed = sorted(name for name in held(row) if held(row)[name] != held(now)[name])
        if changed:
            expected[row.job_id] = (changed, len(skills(now) - skills(row)), len(skills(row) - skills(now)))
    assert expected
    assert {row.job_id: (row.changed, row.skills_added, row.skills_removed) for row in report.collect()} == expected

    fact, old = tables["fact_job_postings"], before.tables()
    stays = ["posting_id", "job_id", "scraped_date_id", "keyword", "url", "scraped_at", "cleaned_at"]
    assert fact.select(stays).exceptAll(old["fact_job_postings"].select(stays)).isEmpty() and fact.count() == len({row.job_id for row in before.inserted.collect()})
    for name, key in (("dim_company", "company_id"), ("dim_location", "location_id"), ("dim_experience", "experience_id")):
        assert fact.join(tables[name], key, "left_anti").isEmpty()
        assert old[name].join(tables[name], key, "left_anti").isEmpty()
    assert tables["bridge_job_skill"].join(tables["dim_skill"], "skill_id", "left_anti").isEmpty()
    links = old["bridge_job_skill"].count() + sum(added - removed for _, added, removed in expected.values())
    assert tables["bridge_job_skill"].count() == links
