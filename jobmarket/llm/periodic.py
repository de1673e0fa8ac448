"""Periodic runs: stretches of a text that say the same words over and over.

In a run every word recurs. A word that occurs once in its segment is in no run, so it splits the
segment, and what is rare in the parts splits them again, until nothing changes. Ordinary prose falls
apart at once. Only what is left is compared with itself, moved on by one lag after the other.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import text_of

COPIES = 2  # a run holds its period twice at least
SIDE = 5  # words beside a match that are looked at before its stretch is measured


def numbered(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    numbers = dict(zip(dict.fromkeys(words), count()))
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def segments(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """The parts (start, end) of at least ``least`` words in which every word recurs."""
    at, often = np.arange(len(words)), np.bincount(words)[words] if len(words) else words
    while len(at):
        kept = at[often >= COPIES]
        first = np.flatnonzero(np.diff(kept, prepend=-2) != 1)
        size = np.diff(first, append=len(kept))
        if len(kept) == len(at) and (size >= least).all():
            return [(int(kept[i]), int(kept[i]) + int(n)) for i, n in zip(first, size)]
        at = kept[np.repeat(size >= least, size)]
        part = np.cumsum(np.diff(at, prepend=-2) != 1)
        _, group, copies = np.unique(part * len(words) + words[at], return_inverse=True, return_counts=True)
        often = copies[group]
    return []


def stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """Where the words that equal those ``lag`` before them begin and end, around ``at``."""
    ends = []
    for later, earlier in ((words[at:], words[at - lag:len(words) - lag]), (words[lag:at][::-1], words[:at - lag][::-1])):
        end, step = 0, 64
        while end < len(later):
            differs = np.flatnonzero(later[end:end + step] != earlier[end:end + step])
            if len(differs):
                end += int(differs[0])
                break
            end, step = min(end + step, len(later)), 2 * step
        ends.append(end)
    return at - ends[1], at + ends[0]


def scan(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of one segment.

    Short lags are compared word by word. A run with a longer lag matches over at least that many
    words, so one of every ``lag`` words is enough to come across it, and all lags together cost
    little more than one. A run shows again at multiples of its period; the shortest one counts.
    """
    size, found = len(words), {}
    near = min(size // COPIES, max(least, 2 * SIDE, math.isqrt(size)))
    for lag in range(1, near + 1):
        differs = np.flatnonzero(words[lag:] != words[:-lag])
        edges = np.r_[-1, differs, size - lag]
        for i in np.flatnonzero(np.diff(edges) > max(least, COPIES * lag) - lag):
            start = int(edges[i]) + 1
            found.setdefault((start, int(edges[i + 1]) - start + lag), lag)

    long = [(start, start + length, lag) for (start, length), lag in found.items() if length > near]
    hits = []
    for step in range(1, (size - 1) // (near + 1) + 1):
        lag = np.arange(near + 1, min(size // COPIES, (size - 1) // step) + 1)
        lag = lag[words[step * lag] == words[(step - 1) * lag]]
        at = step * lag
        for start, end, period in long:
            new = (at - lag < start) | (at >= end) | (lag % period > 0)
            at, lag = at[new], lag[new]
        after = before = True
        for side in range(1, SIDE + 1):
            ahead, back = np.minimum(at + side, size - 1), np.maximum(at - side, lag)
            after, before = after & (words[ahead] == words[ahead - lag]), before & (words[back] == words[back - lag])
        hits += zip(lag[after | before].tolist(), at[after | before].tolist())
    measured = (0, 0)  # lag and end of the last stretch
    for lag, at in sorted(hits):
        if (lag, at) >= measured:
            start, end = stretch(words, at, lag)
            measured = (lag, end)
            if end - start >= max(least, COPIES * lag) - lag:
                found.setdefault((start - lag, end - start + lag), lag)
    return [(start, length, lag) for (start, length), lag in found.items()]


def runs_of(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text, by start and period."""
    numbers = numbered(words)
    found = [(start + first, length, lag) for first, end in segments(numbers, least) for start, length, lag in scan(numbers[first:end], least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12, to: str = "periodic") -> DataFrame:
    """``docs`` with the periodic runs of the whole text and the text without their repeats in ``to``.

    A run is a stretch of words in which words one period apart are equal. It holds its period at
    least twice and ``min_words`` words at least, and no word beside it goes on with it. ``to`` is a
    struct: ``runs``, an array of ``start, length, period`` in words from 0, by start and then period,
    and ``text``, the words without those that a run repeats after its first period, joined by one
    space. Runs may overlap. A null or empty text has no runs and an empty text. Rows are judged one
    by one, so repeated rows have equal results.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, text string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode().split()  # splits at ASCII white space only
            runs = runs_of(words, min_words)
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["runs", "text"])

    return docs.withColumn(to, collapse(text_of(text_col)))
