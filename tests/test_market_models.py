"""Learned and searched results against brute force, held-out labels and planted cases."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmarket.operators import categories, companies, similar, trends
from jobmarket.operators.warehouse import Warehouse
from jobmarket.plans import inputs


@pytest.fixture(scope="module")
def log(spark, medium_dir):
    return inputs.staged_postings(spark, medium_dir)


@pytest.fixture(scope="module")
def market(log):
    return Warehouse(log).prepared()


@pytest.fixture(scope="module")
def skills_of(market):
    rows = market.fact.join(similar.posting_skills(market), "posting_id", "left").select("job_id", "batch_no", "title", "skills").collect()
    return {row.job_id: row for row in rows}


def test_held_out_skills_get_their_category(market):
    half = {name: skills[::2] for name, skills in categories.KNOWN_SKILLS.items()}
    hidden = {skill: name for name, skills in categories.KNOWN_SKILLS.items() for skill in skills[1::2]}
    found = {row.skill_name: row.category for row in categories.categorize_skills(market, half).collect()}
    hidden = {skill: name for skill, name in hidden.items() if skill in found}
    right = sum(found[skill] == name for skill, name in hidden.items()) / len(hidden)
    most_common = max(Counter(hidden.values()).values()) / len(hidden)
    assert len(hidden) >= 10
    assert right >= 0.6 > most_common


def test_near_reposts_against_all_pairs(market, skills_of):
    terms = {}
    for job_id, row in skills_of.items():
        own = {("word", word) for word in row.title.lower().split()} | {("skill", skill) for skill in row.skills or []}
        if len(own) >= 5:
            terms[job_id] = own
    alike = lambda a, b: len(terms[a] & terms[b]) / len(terms[a] | terms[b])
    order = sorted(terms, key=lambda job_id: (skills_of[job_id].batch_no, job_id))
    expected = {b for i, b in enumerate(order) if any(alike(a, b) >= 0.7 for a in order[:i])}
    found = similar.near_reposts(market).collect()
    place = {job_id: i for i, job_id in enumerate(order)}
    assert len(found) == len({row.job_id for row in found})
    for row in found:
        assert place[row.original_id] < place[row.job_id]
        assert row.similarity == pytest.approx(alike(row.job_id, row.original_id)) and row.similarity >= 0.7
    assert expected and len(found) >= 0.9 * len(expected)


def test_large_buckets_are_split(market, monkeypatch):
    whole = similar.near_reposts(market).count()
    monkeypatch.setattr(similar, "LARGE_BUCKET", 2)
    assert similar.near_reposts(market).count() >= 0.9 * whole


def test_bundles_against_a_plain_count(market, skills_of):
    postings = [frozenset(row.skills or []) for row in skills_of.values()]
    least = max(5, math.ceil(len(postings) / 100))
    counts = Counter(frozenset(some) for own in postings for size in (3, 4) for some in combinations(sorted(own), size))
    threes = {some: n for some, n in counts.items() if len(some) == 3 and n >= least}
    fuller = defaultdict(int)
    for some, n in counts.items():
        if len(some) == 4:
            for one in some:
                fuller[some - {one}] = max(fuller[some - {one}], n)
    found = {frozenset(row.skills): row for row in similar.skill_bundles(market).collect()}
    assert {some: row.postings for some, row in found.items() if row.size == 3} == {some: n for some, n in threes.items() if fuller[some] < n}
    for some, row in found.items():
        assert row.postings == sum(some <= own for own in postings) and row.skills == sorted(some)


def misspelt(name, draw):
    at = draw.choice([i for i in range(1, len(name) - 2) if name[i].isalpha() and name[i + 1].isalpha() and name[i] != name[i + 1]])
    return draw.choice([name[:at] + name[at + 1:], name[:at] + name[at] + name[at:], name[:at] + name[at + 1] + name[at] + name[at + 2:]])


def test_misspelt_companies_share_an_employer(spark, log):
    """Half of the rows of some companies are misspelt for the test."""
    draw = random.Random(6)
    names = [r.company for r in log.select("company").distinct().collect() if sum(map(str.isalpha, r.company)) >= 8 and r.company.lower() != "confidential"]
    wrong = {name: misspelt(name, draw) for name in sorted(names)[::4][:100]}
    changed = spark.createDataFrame(list(wrong.items()), "company string, misspelt string")
    rows = (log.join(F.broadcast(changed), "company", "left")
            .withColumn("company", F.when(F.col("seq") % 2 == 0, F.coalesce("misspelt", "company")).otherwise(F.col("company"))))
    employer = {row.company_name: row.employer for row in companies.company_matches(Warehouse(rows.select(log.columns)).prepared()).collect()}
    both = [(name, other) for name, other in wrong.items() if name in employer and other in employer]
    assert len(both) >= 10
    assert sum(employer[name] == employer[other] for name, other in both) >= 0.9 * len(both)
    original = {other: name for name, other in wrong.items()}
    first_words = lambda name: tuple(original.get(name, name).lower().split()[:2])
    mixed = {name for name, own in employer.items() if first_words(name) != first_words(own)}
    assert len(mixed) <= 0.05 * len(employer)


def test_survival_with_ties_and_postings_still_listed(spark):
    rows = [("a", "x", 1), ("a", "x", 1), ("a", "x", 4), ("a", "y", 2), ("a", "y", 5), ("a", "z", 3), ("a", "open", 1), ("a", "open", 20),
            ("b", "late", 19), ("b", None, 1), ("c", "", 1), ("d", "one", 1)]
    found = trends.posting_survival(spark.createDataFrame(rows, "keyword string, job_id string, batch_no int")).collect()
    assert sorted((r.keyword, r.span, r.at_risk, r.ended, round(r.survival, 9)) for r in found) == [
        ("a", 0, 4, 1, 0.75), ("a", 3, 3, 2, 0.25), ("d", 0, 1, 1, 0.0)]


def plain_cuts(values, runs):
    """Every way to cut the series."""
    means = {day: np.mean([v for v, r in zip(values, runs) if r % 7 == day]) for day in {r % 7 for r in runs}}
    adjusted = [v - means[r % 7] for v, r in zip(values, runs)]
    penalty = 3 * math.log(len(values)) * np.mean(np.diff(adjusted) ** 2) / 2
    ways = []
    for count in range(len(values) // 7):
        for cuts in combinations(range(7, len(values) - 6), count):
            edges = [0, *cuts, len(values)]
            if all(b - a >= 7 for a, b in zip(edges, edges[1:])):
                total = sum(sum((np.array(adjusted[a:b]) - np.mean(adjusted[a:b])) ** 2) for a, b in zip(edges, edges[1:])) + count * penalty
                ways.append((round(total, 6), count, list(cuts)))
    return min(ways)[2]


def test_breaks_against_every_cut():
    draw = np.random.default_rng(2)
    for size in (13, 14, 21, 30):
        for step in (0, 3, 40):
            runs = np.arange(5, 5 + size)
            values = draw.integers(0, 6, size) + 5.0 * (runs % 7 == 2) + step * (runs > 5 + size // 2)
            assert trends.cuts_of(values, runs) == (plain_cuts(values, runs) if size >= 14 else [])
    weekly = np.tile([5.0, 6, 7, 8, 9, 0, 1], 9)
    assert trends.cuts_of(weekly, np.arange(63)) == []


def test_breaks_of_a_report(spark):
    report = [(run, "steady", 5) for run in range(1, 41)] + [(run, "grown", 2 if run < 20 else 30) for run in range(1, 41)]
    found = trends.trend_breaks(spark.createDataFrame(report, "batch_no int, keyword_slug string, inserted long"), spark.range(1, 41).select(F.col("id").cast("int").alias("batch_no")))
    assert [tuple(r) for r in found.collect()] == [("grown", 20, 2.0, 30.0)]
