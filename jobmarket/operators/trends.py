"""How long postings stay listed, and when the number of new ones changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST = 7  # runs in a segment, and in the pattern that repeats


def posting_survival(raw: DataFrame, grace: int = 7) -> DataFrame:
    """The Kaplan-Meier curve of listing times per keyword, in runs.

    A posting that was seen in the last ``grace`` runs is still listed: it counts as at risk up to its
    present span but never as ended.
    """
    last_run = raw.agg(F.max("batch_no")).scalar()
    spans = (raw.filter(F.coalesce("job_id", F.lit("")) != "").groupBy("keyword", "job_id")
             .agg((F.max("batch_no") - F.min("batch_no")).alias("span"), (F.max("batch_no") < last_run - grace).alias("over")))
    longer = Window.partitionBy("keyword").orderBy(F.desc("span"))  # over one row for each span
    shorter = Window.partitionBy("keyword").orderBy("span")
    # A product of factors; it stays 0 once everything has ended.
    survival = F.when(F.min("left").over(shorter) > 0, F.exp(F.sum(F.log(F.when(F.col("left") > 0, F.col("left")))).over(shorter))).otherwise(0.0)
    return (spans.groupBy("keyword", "span").agg(F.count("*").alias("n"), F.count_if("over").alias("ended"))
            .withColumn("at_risk", F.sum("n").over(longer)).filter("ended > 0")
            .withColumn("left", 1 - F.col("ended") / F.col("at_risk"))
            .select("keyword", F.col("span").cast("int").alias("span"), "at_risk", "ended", survival.alias("survival")))


def cuts_of(values: np.ndarray, runs: np.ndarray) -> list[int]:
    """Where to cut a series so that squared distances from the segments' means, plus a penalty for each cut, are least."""
    size = len(values)
    if size < 2 * SHORTEST:
        return []
    days = runs % SHORTEST
    means = np.bincount(days, values, SHORTEST) / np.maximum(np.bincount(days, minlength=SHORTEST), 1)
    adjusted = values - means[days]
    penalty = 3 * np.log(size) * np.mean(np.diff(adjusted) ** 2) / 2
    sums, squares = np.r_[0, np.cumsum(adjusted)], np.r_[0, np.cumsum(adjusted ** 2)]
    tie = 1e-9 * (1 + squares[-1])
    best: list = [(0.0, [])] + [None] * size
    for end in range(SHORTEST, size + 1):
        for start in [0, *range(SHORTEST, end - SHORTEST + 1)]:
            if best[start] is not None:
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                total, cuts = best[start][0] + spread + penalty * (start > 0), best[start][1] + [start] * (start > 0)
                if best[end] is None or total < best[end][0] - tie or (total < best[end][0] + tie and (len(cuts), cuts) < (len(best[end][1]), best[end][1])):
                    best[end] = total, cuts
    return best[size][1]


def trend_breaks(report: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs at which a keyword's number of newly inserted postings moved to a lasting new level.

    ``report`` is the warehouse's load report and ``runs`` holds every ``batch_no``. Differences between
    days of a seven-run pattern are taken out first. One series has a value for each run, so it fits a task.
    """
    every_run = runs.agg(F.collect_set("batch_no")).scalar()
    grid = report.select("keyword_slug").distinct().withColumn("runs", every_run)
    series = (grid.select("keyword_slug", F.explode("runs").alias("batch_no")).join(report, ["keyword_slug", "batch_no"], "left")
              .select("keyword_slug", "batch_no", F.coalesce("inserted", F.lit(0)).cast("double").alias("inserted")))

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("batch_no")
        values, runs = rows["inserted"].to_numpy(), rows["batch_no"].to_numpy()
        cuts = cuts_of(values, runs)
        edges = [0, *cuts, len(values)]
        levels = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"keyword_slug": rows["keyword_slug"].iloc[0], "batch_no": runs[cuts].astype("int32"), "before": levels[:-1], "after": levels[1:]})

    return series.groupBy("keyword_slug").applyInPandas(breaks, "keyword_slug string, batch_no int, before double, after double")
