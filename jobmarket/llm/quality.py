"""Quality rules: an isolation forest over rule statistics of documents.

Random splits isolate unusual documents after few steps, so short paths mean anomalies. The
forest is grown from documents labelled good, and the labels set the path length from which on a
document is rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import text_of

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST = 0.01
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def count_rules(text: str) -> tuple[int, ...]:
    """The statistics in ``COUNTS`` of one text."""
    words = text.encode().split()  # splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        last = -1  # last word that counts already
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 2 - max(last, at - 1)
                last = at + 2
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: logarithms of ratios to the number of words.

    ``LEAST`` keeps ratios of 0 finite; smaller ratios all count as about the same.
    """
    return np.log(counts[:, 1:] / np.maximum(counts[:, :1], 1) + LEAST)


def mean_path(size: int) -> float:
    """Average path length of an unsuccessful search in a binary tree over ``size`` points."""
    return 0.0 if size < 2 else 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size if size > 2 else 1.0


@dataclass
class IsolationForest:
    """Trees as arrays: a node splits ``feature`` at ``cut``; a leaf has feature -1 and its path length in ``cut``."""

    trees: list[tuple[np.ndarray, np.ndarray]]
    sample: int
    threshold: float = 1.0

    @classmethod
    def grow(cls, points: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7,
             space: np.ndarray | None = None) -> IsolationForest:
        """Trees over random samples of ``points``. Splits fall anywhere in the space that ``space``
        (by default ``points``) takes up, so that parts of it without points are cut off early."""
        space = points if space is None else space
        draw, sample = np.random.default_rng(seed), min(sample, len(points))
        depth = max(1, math.ceil(math.log2(max(sample, 2))))
        grown = []
        for _ in range(trees):
            feature, cut = np.full(2 << depth, -1), np.zeros(2 << depth)
            waiting = [(1, 0, points[draw.choice(len(points), sample, replace=False)], space.min(axis=0), space.max(axis=0))]
            while waiting:
                node, level, own, low, high = waiting.pop()
                varied = np.flatnonzero(high > low)
                if level == depth or len(own) < 2 or not len(varied):
                    cut[node] = level + mean_path(len(own))
                    continue
                feature[node] = f = draw.choice(varied)
                cut[node] = draw.uniform(low[f], high[f])
                left = own[:, f] <= cut[node]
                below, above = high.copy(), low.copy()
                below[f] = above[f] = cut[node]
                waiting += [(2 * node, level + 1, own[left], low, below), (2 * node + 1, level + 1, own[~left], above, high)]
            grown.append((feature, cut))
        return cls(grown, sample)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Anomaly scores: near 1 for points that few splits isolate, below 0.5 for common ones."""
        total, rows = np.zeros(len(points)), np.arange(len(points))
        for feature, cut in self.trees:
            node = np.ones(len(points), np.int64)
            while (inner := feature[node] >= 0).any():
                at = node[inner]
                node[inner] = 2 * at + (points[rows[inner], feature[at]] > cut[at])
            total += cut[node]
        return 2.0 ** (-total / len(self.trees) / max(mean_path(self.sample), 1.0))

    def calibrate(self, points: np.ndarray, good: np.ndarray, max_loss: float) -> IsolationForest:
        """Sets the threshold that separates good from bad best while losing ``max_loss`` of the good at most."""
        scores = self.score(points)
        floor = float(np.quantile(scores[good], 1 - max_loss)) if good.any() else 1.0
        cuts = np.unique(np.r_[floor, scores[scores >= floor]])
        caught = [(scores[~good] > cut).mean() - (scores[good] > cut).mean() if (~good).any() and good.any() else 0.0 for cut in cuts]
        best = np.flatnonzero(np.array(caught) >= max(caught) - 1e-9)
        # Between the threshold and the next higher score lies nothing known; the middle leaves room for new good rows.
        at = int(best[-1])
        self.threshold = float((cuts[at] + (cuts[at + 1] if at + 1 < len(cuts) else cuts[at])) / 2)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                max_rows: int = 20_000, max_loss: float = 0.002) -> IsolationForest | None:
    """A forest from at most ``max_rows`` labelled documents (quality 1 is good, 0 is bad).

    The rows are the ones whose ids hash lowest, so refits agree. Without good rows there is
    no forest, and only the base rules decide.
    """
    chosen = (labels.filter(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.min(quality_col).alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), text_of(text_col).alias("_text")).join(F.broadcast(chosen), "_id")  # max_rows at most
            .select("_id", "_quality", rule_counts("_text").alias("counts")).select("_id", "_quality", "counts.*")
            .dropDuplicates(["_id"]).orderBy("_id").toPandas())
    counts, good = rows[COUNTS].to_numpy("float64"), rows["_quality"].to_numpy() == 1
    usual = ~base_fails(counts)
    if usual.sum() < 2:
        return None
    points, normal = features(counts[usual]), good[usual]
    if not normal.any():
        return None
    return IsolationForest.grow(points[normal], space=points).calibrate(points, normal, max_loss)


def base_fails(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])


def rule_counts(text_col: str):
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_rules(text) for text in texts], columns=COUNTS)

    return count(text_col)


def judge(docs: DataFrame, forest: IsolationForest | None, text_col: str = "text", to: str = "rules") -> DataFrame:
    """``docs`` with the struct ``to``: the statistics, ``base_failed``, ``anomaly`` and ``kept``.

    Base rules reject texts under 50 words and those in which over half of the words lie in
    three-word windows that occur again. The forest judges the rest. A null text is empty.
    """
    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, anomaly double, kept boolean")
    def rules(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([count_rules(text) for text in texts], columns=COUNTS)
        counts = out.to_numpy("float64").reshape(-1, len(COUNTS))
        out["base_failed"] = base_fails(counts)
        out["anomaly"] = forest.score(features(counts)) if forest else 0.0
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (forest.threshold if forest else 1.0))
        return out

    return docs.withColumn(to, rules(text_of(text_col)))
