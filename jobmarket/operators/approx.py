"""Approximate market figures for very large ranges.

Distinct counts use theta sketches, which have a bounded size however many rows a group holds.
They are exact while the values fit into the sketch.
Heavy hitters rest on Spark's partial (map-side) aggregation: each task ships one counter
per distinct skill it saw, so the exchange grows with the skill vocabulary, not the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .analytics import _fact_in_range
from .warehouse import Warehouse

SKETCH_LOG_SIZE = 14  # counts up to thousands are exact; beyond, the standard error is under 1%


def _distinct(values: DataFrame, column: str) -> Column:
    """Theta-sketch estimate of the distinct values of ``column``."""
    return values.select(F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_LOG_SIZE))).scalar()


def approx_market_kpis(wh: Warehouse, date_from=None, date_to=None) -> DataFrame:
    facts = _fact_in_range(wh, date_from, date_to)
    postings = facts.select(F.count(F.lit(1))).scalar()
    skills = wh.bridge.join(facts.select("posting_id"), "posting_id", "left_semi")
    cities = wh.dim_location.join(facts.select("location_id").distinct(), "location_id", "left_semi")
    return wh.spark.range(1).select(
        F.lit(date_from).cast("date").alias("date_from"), F.lit(date_to).cast("date").alias("date_to"), postings.alias("postings"),
        F.least(_distinct(facts, "company_id"), postings).cast("double").alias("companies"),
        _distinct(skills, "skill_id").cast("double").alias("skills"),
        F.least(_distinct(cities, "city"), postings).cast("double").alias("cities"))


def approx_top_skills(wh: Warehouse, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Every skill with at least ``phi`` of all skill mentions, with its mention count.

    The per-skill counts are combined map-side, so the count returned is exact (well within
    ``epsilon``); skills under the threshold are dropped after the aggregate.
    """
    m = wh.bridge.select(F.count(F.lit(1))).scalar()
    counts = wh.bridge.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= F.lit(phi) * m)
            .join(wh.dim_skill.select("skill_id", "skill_name"), "skill_id")
            .select("skill_name", F.col("n").cast("double").alias("est_count"))
            .orderBy(F.desc("est_count"), "skill_name"))


# Stated in SQL (DuckDB dialect): the heavy hitters with their exact counts (which the job
# returns), and the market figures, exact as long as the values fit into the sketch.
def _sql():
    from .analytics import MARKET_KPIS_SQL, TOP_SKILLS_SQL
    heavy = f"""
SELECT skill_name, job_count::DOUBLE AS est_count FROM ({TOP_SKILLS_SQL})
WHERE job_count >= 0.01 * (SELECT sum(job_count) FROM ({TOP_SKILLS_SQL}))
"""
    kpis = f"""
SELECT date_from, date_to, postings, companies::DOUBLE AS companies, skills::DOUBLE AS skills,
       cities::DOUBLE AS cities
FROM ({MARKET_KPIS_SQL})
"""
    return heavy, kpis


APPROX_TOP_SKILLS_SQL, APPROX_MARKET_KPIS_SQL = _sql()
