"""Reports without a SQL statement, against brute-force versions over the collected warehouse."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from jobmarket.operators import activity, drift, skills
from jobmarket.operators import analytics as A
from jobmarket.operators.approx import approx_market_kpis, approx_top_skills
from jobmarket.operators.clusters import repost_clusters
from jobmarket.operators.merge import upsert_staging
from jobmarket.operators.warehouse import Warehouse
from jobmarket.plans import inputs, staging


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    log = inputs.staged_postings(spark, folder)
    wh = Warehouse(log)
    fact = wh.fact.collect()
    bridge = wh.bridge.collect()
    names = {r["skill_id"]: r["skill_name"] for r in wh.dim_skill.collect()}
    levels = {r["experience_id"]: r["level"] for r in wh.dim_experience.collect()}
    cities = {r["location_id"]: r["city"] for r in wh.dim_location.collect()}
    companies = {r["company_id"]: r["company_name"] for r in wh.dim_company.collect()}
    dates = {r["date_id"]: r["full_date"] for r in wh.dim_date.collect()}
    links = defaultdict(set)
    for b in bridge:
        links[b["posting_id"]].add(names[b["skill_id"]])
    return dict(wh=wh, log=log, fact=fact, bridge=bridge, links=links, levels=levels, cities=cities,
                companies=companies, dates=dates, skills=names, folder=folder)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_cooccurrence(built):
    n = len(built["fact"])
    count = Counter(s for ss in built["links"].values() for s in ss)
    pairs = Counter()
    for ss in built["links"].values():
        for a in ss:
            for b in ss:
                if a < b:
                    pairs[(a, b)] += 1
    expected = {k: (v, v * n / (count[k[0]] * count[k[1]])) for k, v in pairs.items() if v >= 2}
    got = {(r["skill_a"], r["skill_b"]): (r["postings"], r["lift"])
           for r in A.skill_cooccurrence(built["wh"], min_postings=2).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and close(got[k][1], expected[k][1]) for k in got)


def test_skills_by_level_and_keyword(built):
    for report, key in ((A.skills_by_level(built["wh"], k=3), lambda f: built["levels"][f["experience_id"]]),
                        (A.skills_by_keyword(built["wh"], k=3), lambda f: f["keyword"])):
        groups = defaultdict(list)
        for f in built["fact"]:
            groups[key(f)].append(f)
        expected = {}
        for g, facts in groups.items():
            c = Counter(s for f in facts for s in built["links"][f["posting_id"]])
            ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
            for i, (s, n) in enumerate(ranked, 1):
                expected[(g, i)] = (s, n, n / len(facts))
        got = {(r[0], r["rank"]): (r["skill_name"], r["job_count"], r["share"]) for r in report.collect()}
        assert got.keys() == expected.keys()
        assert all(got[k][:2] == expected[k][:2] and close(got[k][2], expected[k][2]) for k in got)


def test_city_level_matrix_and_histogram(built):
    c = Counter()
    for f in built["fact"]:
        city, level = built["cities"][f["location_id"]], built["levels"][f["experience_id"]]
        c[(city, level)] += 1
        c[(city, None)] += 1
        c[(None, None)] += 1
    got = {(r["city"], r["level"]): r["postings"] for r in A.city_level_matrix(built["wh"]).collect()}
    assert got == dict(c)
    hist = {r["bucket"]: r["postings"] for r in A.posting_age_histogram(built["wh"]).collect()}
    assert sum(hist.values()) == len(built["fact"]) and len(hist) == 7


def test_trends(built):
    per = Counter((built["skills"][b["skill_id"]], None) for b in built["bridge"])
    assert per
    by_day = Counter()
    date_of = {f["posting_id"]: built["dates"][f["scraped_date_id"]] for f in built["fact"]}
    for b in built["bridge"]:
        by_day[(built["skills"][b["skill_id"]], date_of[b["posting_id"]])] += 1
    got = {(r["skill_name"], r["full_date"]): (r["job_count"], r["moving_7d"])
           for r in A.skill_daily_trend(built["wh"]).collect()}
    for (skill, day), (n, moving) in got.items():
        assert n == by_day[(skill, day)]
        assert moving == sum(by_day.get((skill, day - dt.timedelta(days=i)), 0) for i in range(7))
    kw = Counter((f["keyword"], date_of[f["posting_id"]]) for f in built["fact"])
    for r in A.daily_trend_by_keyword(built["wh"]).collect():
        assert r["postings"] == kw[(r["keyword"], r["full_date"])]
        assert r["cumulative"] == sum(v for (k, d), v in kw.items() if k == r["keyword"] and d <= r["full_date"])


def test_company_profile_and_aliases(built):
    by_company = defaultdict(list)
    for f in built["fact"]:
        by_company[built["companies"][f["company_id"]]].append(f)
    got = {(r["company_name"], r["rank"]): (r["skill_name"], r["job_count"], r["postings"])
           for r in A.company_skill_profile(built["wh"], min_postings=2).collect()}
    expected = {}
    for name, facts in by_company.items():
        if len(facts) < 2:
            continue
        c = Counter(s for f in facts for s in built["links"][f["posting_id"]])
        for i, (s, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5], 1):
            expected[(name, i)] = (s, n, len(facts))
    assert got == expected
    for r in A.skill_aliases(built["wh"]).collect():
        assert len(r["variants"]) >= 2 and r["variants"] == sorted(r["variants"])


def test_approximations(built):
    exact = A.market_kpis(built["wh"]).first()
    approx = approx_market_kpis(built["wh"]).first()
    assert approx["postings"] == exact["postings"]
    for c in ("companies", "skills", "cities"):
        if exact[c] < 100:
            assert approx[c] == exact[c]
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    m = len(built["bridge"])
    counts = Counter(built["skills"][b["skill_id"]] for b in built["bridge"])
    heavy = {r["skill_name"]: r["est_count"] for r in approx_top_skills(built["wh"]).collect()}
    assert {s for s, n in counts.items() if n >= 0.01 * m} <= heavy.keys()
    assert all(counts[s] >= 0.009 * m and abs(v - counts[s]) <= 0.001 * m for s, v in heavy.items())


def test_repost_clusters(built):
    state = upsert_staging(built["log"]).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for r in state:
        find(r["job_id"])
        if r["url"] is not None:
            owners["u:" + r["url"].split("?", 1)[0]].add(r["job_id"])
        title = (r["title"] or "").strip().lower()
        if title and (r["company"] or "") not in ("", "Unknown", "Confidential"):
            owners[("t", title, r["company"], r["location_city"] or "")].add(r["job_id"])
    for ids in owners.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(set)
    for j in parent:
        groups[find(j)].add(j)
    expected = {j: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for j in g}
    got = {r["job_id"]: (r["cluster_id"], r["size"]) for r in repost_clusters(upsert_staging(built["log"])).collect()}
    assert got == expected


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark, data_root):
    table = inputs.table(spark, f"{data_root}/{request.param}", "raw_postings")
    return table, table.collect()


def test_postings_under_several_keywords(raw):
    table, rows = raw
    found, ids = defaultdict(dict), defaultdict(set)
    for r in sorted(rows, key=lambda r: (r["batch_no"], r["seq"])):
        if r["job_id"]:
            found[r["job_id"]].setdefault(r["keyword"], None)  # keeps the order of arrival
            ids[r["keyword"]].add(r["job_id"])
    got = {r["job_id"]: (r["keywords"], r["n_keywords"], r["first_keyword"]) for r in activity.cross_keyword_postings(table).collect()}
    assert got == {job: (sorted(words), len(words), next(iter(words))) for job, words in found.items() if len(words) >= 2}
    overlap = {(r["keyword_a"], r["keyword_b"]): (r["shared"], r["jaccard"]) for r in activity.keyword_overlap(table).collect()}
    expected = {(a, b): (len(ids[a] & ids[b]), len(ids[a] & ids[b]) / len(ids[a] | ids[b]))
                for a, b in combinations(sorted(ids), 2) if ids[a] & ids[b]}
    assert overlap.keys() == expected.keys()
    assert all(overlap[k][0] == expected[k][0] and close(overlap[k][1], expected[k][1]) for k in overlap)


def test_selector_drift(raw):
    table, rows = raw
    total, missed = Counter(), Counter()
    for r in rows:
        total[r["batch_no"], r["keyword"]] += 1
        for field in drift.FIELDS:
            missed[r["batch_no"], r["keyword"], field] += not r[field] or r[field] == drift.TEXT_DEFAULTS.get(field)
    got = {(r["batch_no"], r["keyword"], r["field"]): r for r in drift.selector_drift(table).collect()}
    assert got.keys() == missed.keys()
    for (run, keyword, field), r in got.items():
        before = sum(total[run - i, keyword] for i in range(1, 8))
        share = missed[run, keyword, field] / total[run, keyword]
        assert (r["postings"], r["defaulted"]) == (total[run, keyword], missed[run, keyword, field]) and close(r["share"], share)
        if before:
            earlier = sum(missed[run - i, keyword, field] for i in range(1, 8)) / before
            assert close(r["previous_share"], earlier) and close(r["change"], share - earlier)
        else:
            assert r["previous_share"] is None and r["change"] is None


def test_posting_dates(built):
    expected = Counter(None if f["days_ago"] is None else built["dates"][f["scraped_date_id"]] - dt.timedelta(days=f["days_ago"])
                       for f in built["fact"])
    assert {r["posted_date"]: r["postings"] for r in A.posting_date_trend(built["wh"]).collect()} == expected


def test_reconciled_counts(built, spark):
    log = built["log"].collect()
    owner = {r["job_id"]: r["keyword_slug"] for r in built["wh"].inserted.select("job_id", "keyword_slug").collect()}
    expected = {}
    for slug in {r["keyword_slug"] for r in log}:
        rows = [r["job_id"] for r in log if r["keyword_slug"] == slug]
        state = {job for job in rows if job}
        own = sum(owner[job] == slug for job in state)
        expected[slug] = (len(rows), rows.count(""), len(state), own, len(state) - own)
    assert {r[0]: tuple(r)[1:] for r in staging.reconcile_counts(spark, built["folder"]).collect()} == expected


def test_skill_lifetime(built):
    days, runs = defaultdict(set), defaultdict(set)
    for r in built["wh"].inserted.select("batch_no", "scraped_at", "skills").collect():
        for skill in {s.strip().lower() for s in r["skills"] or [] if s} - {""}:
            runs[skill].add(r["batch_no"])
            try:
                days[skill].add(dt.date.fromisoformat((r["scraped_at"] or "")[:10]))
            except ValueError:
                pass  # a posting without a valid date counts for the runs only
    got = {r["skill_name"]: (r["first_date"], r["last_date"], r["runs"]) for r in skills.skill_lifetime(built["wh"]).collect()}
    assert got == {s: (min(days[s], default=None), max(days[s], default=None), sorted(runs[s])) for s in runs}
