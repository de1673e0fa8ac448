"""Physical-plan properties that matter at scale: no Python on hot paths, filters and column
pruning reach the scan, no cartesian products, and no shuffle where none is needed."""

from __future__ import annotations

import pytest

from jobmarket.plans import files, postings, staging


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_narrow_jvm_stage(spark, small_dir):
    p = plan(postings.clean_postings(spark, small_dir))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p


def test_batch_filter_reaches_the_scan(spark, small_dir):
    p = plan(staging.staging_as_of_batch(spark, small_dir, 30))
    assert "LessThanOrEqual(batch_no,30)" in p


def test_column_pruning(spark, small_dir):
    p = plan(postings.posting_lifetime(spark, small_dir))
    assert "ReadSchema: struct<batch_no:int,job_id:string,keyword:string>" in p


@pytest.mark.parametrize("job", [staging.top_skills, staging.jobs_by_city, staging.level_share, staging.market_kpis,
                                 staging.skill_cooccurrence, staging.city_level_matrix, staging.skills_by_keyword,
                                 postings.keyword_overlap, postings.listing_churn, files.quality_report],
                         ids=lambda f: f.__name__)
def test_no_cartesian_products(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p
