"""Repost clusters: connected components of job ids linked by shared attributes.

Two ids are linked when they share a link (URL without its query string) or the same
(normalised title, company, city). Of the ids that share a value the smallest one stands for all:
each other id is linked to it, so a value that many reposts share is never expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import stored
from .components import connected

EXCLUDED_COMPANIES = ["", "Unknown", "Confidential"]


def link_keys(state: DataFrame) -> DataFrame:
    """(job_id, key) edges of the bipartite id-attribute graph."""
    link = strip_ws(F.split("url", r"\?", 2)[0])  # a blank one links nothing
    url_key = F.when(link != "", F.concat(F.lit("u:"), F.split("url", r"\?", 2)[0]))
    title = F.lower(strip_ws("title"))
    same_job = F.when((title != "") & ~F.coalesce(F.col("company"), F.lit("")).isin(*EXCLUDED_COMPANIES),
                      F.concat_ws("\x1f", F.lit("t:"), title, "company", F.coalesce("location_city", F.lit(""))))
    edges = state.select("job_id", F.explode(F.array(url_key, same_job)).alias("key"))
    return edges.filter(F.col("key").isNotNull()).distinct()


def repost_clusters(state: DataFrame) -> DataFrame:
    """One row per job_id in a component of two or more ids: cluster_id, its smallest job_id, and size."""
    # One node per distinct job_id; an id staged under several slugs contributes all its rows' links.
    keys = link_keys(state.select("job_id", "url", "title", "company", "location_city"))
    # Stored, so that the join shuffles both sides itself and can split a value that very many ids share.
    first = stored(keys.groupBy("key").agg(F.min("job_id").alias("b"), F.count("*").alias("ids")).filter("ids > 1"), "first-postings")
    members = connected(keys.join(first, "key").select(F.col("job_id").alias("a"), "b"))
    sizes = stored(members.groupBy("root").agg(F.count("*").alias("size")), "cluster-sizes")
    return members.join(sizes, "root").select(F.col("node").alias("job_id"), F.col("root").alias("cluster_id"), "size")
