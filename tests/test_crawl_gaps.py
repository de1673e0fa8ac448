"""Gaps between crawls, streamed in files that arrive out of order, against all times sorted."""

from __future__ import annotations

import datetime as dt
from jobmarket.plans import topic as jobs
from jobmarket.streaming import gaps


def test_times_exactly_the_limit_apart_are_no_gap(spark, tmp_path):
    """Messages made up for the test."""
    value = lambda day, hour: f'{{"job_id": "a", "keyword": "k", "scraped_at": "2026-09-0{day}T{hour:02}:00:00+00:00"}}'.encode()
    rows = [(value(1, 0), 0), (value(2, 12), 1), (value(4, 1), 2)]
    topic_rows = spark.createDataFrame(rows, "value binary, offset bigint").selectExpr(
        "cast('a' as binary) key", "value", "'t' topic", "0 partition", "offset", "timestamp'2026-09-05' timestamp")
    topic_rows.write.parquet(str(tmp_path / "topic"))
    gaps.run_crawl_sessions(spark, str(tmp_path / "topic"), str(tmp_path / "sessions"), str(tmp_path / "checkpoint"), "36 hours")
    assert [r.hours for r in gaps.crawl_gaps(spark, str(tmp_path / "sessions"), "36 hours").collect()] == [37.0]
