"""Repeated passages across and within documents, by seed and extend.

Every run of ``min_words`` words holds one word sequence that winnowing picks: the one with the
smallest hash. Equal runs pick it at the same place, so these anchors are enough to find every
repeat. An anchor that occurs once is dropped. Around the others the match is extended both ways:
first over the whole stretch that relies on the anchor, which settles copies at once, and where
stretches differ, window by window until both sides end. What is left are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import document_key, stored, text_of

GRAM_WORDS = 8
KEY = ["key_a", "key_b"]
BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
CACHED_WORDS = 200_000
WINDOWS_AT_ONCE = 200_000


class WordHashes(dict):
    """64-bit hashes of words, kept up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class Runs:
    """Hashes of any run of a text's words, from running sums."""

    hashes = WordHashes()
    powers = np.ones((2, 1), np.uint64)

    def __init__(self, words: list[bytes]):
        size = len(words)
        if self.powers.shape[1] <= size:
            steps = np.repeat(np.array([[BASE], [INVERSE]], np.uint64), 2 * size, axis=1)
            steps[:, 0] = 1
            Runs.powers = np.multiply.accumulate(steps, axis=1)
        values = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, size)
        self.sums = np.r_[np.uint64(0), np.cumsum(values * self.powers[1, :size], dtype=np.uint64)]

    def of(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the ``length`` words from ``first`` on, the same wherever they stand."""
        return mixed((self.sums[first + length] - self.sums[first]) * self.powers[0, first])


def mixed(value: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def words_of(text: str) -> list[bytes]:
    return text.encode().split()  # splits at ASCII white space only


def seeds(words: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """The anchors of a text: hash, hash of the stretch that relies on it, first window, windows."""
    runs, windows = Runs(words), len(words) - min_words + 1
    grams = runs.of(np.arange(len(words) - GRAM_WORDS + 1), GRAM_WORDS)
    at = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(grams, min_words - GRAM_WORDS + 1).argmin(axis=1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, windows])
    place = (at[first] - first + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    stretch = mixed(runs.of(first, count + min_words - 1) + place + count.astype(np.uint64))
    return grams[at[first]], stretch, first, count


def frame(found: list[tuple], names: list[str]) -> pd.DataFrame:
    """One frame from the arrays of many texts; each of ``found`` starts with the text's two keys."""
    size = [len(row[2]) for row in found]
    keys = np.array([row[:2] for row in found], np.int64)
    columns = {"key_a": np.repeat(keys[:, 0], size), "key_b": np.repeat(keys[:, 1], size)}
    return pd.DataFrame(columns | {name: np.concatenate([row[2 + i] for row in found]) for i, name in enumerate(names)})


def find_seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """``key_a, key_b, first, windows, anchor, stretch``: one row per anchor of each text."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, found = batch.iloc[at:at + 500], []
                for key_a, key_b, text in zip(part["key_a"], part["key_b"], part["text"]):
                    words = words_of(text)
                    if len(words) >= min_words:
                        anchor, stretch, first, count = seeds(words, min_words)
                        found.append((key_a, key_b, first.astype("int32"), count.astype("int32"), anchor.view("int64"), stretch.view("int64")))
                if found:
                    yield frame(found, ["first", "windows", "anchor", "stretch"])

    return docs.select(*KEY, "text").mapInPandas(rows, "key_a long, key_b long, first int, windows int, anchor long, stretch long")


def open_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """``key_a, key_b, first, run_a, run_b`` for every window in the ``stretches`` of each text."""
    names = ["first", "run_a", "run_b"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for key_a, key_b, text, stretches in zip(batch["key_a"], batch["key_b"], batch["text"], batch["stretches"]):
                runs = Runs(words_of(text))
                first = np.concatenate([np.arange(x["first"], x["first"] + x["windows"]) for x in stretches])
                found.append((key_a, key_b, first.astype("int32"), runs.of(first, min_words).view("int64"), runs.of(first + 1, min_words - 2).view("int64")))
                size += len(first)
                if size >= WINDOWS_AT_ONCE:
                    yield frame(found, names)
                    found, size = [], 0
            if found:
                yield frame(found, names)

    return texts.mapInPandas(rows, "key_a long, key_b long, first int, run_a long, run_b long")


def repeated_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``key_a, key_b, spans``: for each text the runs (first word, end) that also occur elsewhere."""
    found = stored(find_seeds(docs, min_words), "passage-seeds")
    stretches = found.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"))
    shared = stretches.groupBy("anchor").agg(F.count("*").alias("stretches")).filter("stretches > 1")
    alive = (stretches.join(shared, "anchor", "left").filter("copies > 1 or stretches is not null")
             .select("anchor", "stretch", "copies", F.col("stretches").isNotNull().alias("open")))
    seeded = stored(found.join(alive, ["anchor", "stretch"]).drop("anchor"), "passage-matches")

    # Equal stretches are settled. Of each, one stands for all when different stretches are compared.
    settled = seeded.filter("copies > 1").select(*KEY, F.col("first"), (F.col("first") + F.col("windows") - 1 + min_words).alias("end"))
    samples = (seeded.filter("open").groupBy("stretch")
               .agg(F.min(F.struct(*KEY, "first", "windows")).alias("one")).select("one.*")
               .groupBy(*KEY).agg(F.collect_list(F.struct("first", "windows")).alias("stretches")))
    windows = stored(open_windows(docs.join(samples, KEY), min_words), "passage-windows")
    # Stored, so that the join below shuffles both sides itself and can split a passage that stands in very many texts.
    again = stored(windows.groupBy("run_a", "run_b").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "passage-repeats")
    matched = windows.join(again, ["run_a", "run_b"]).select(*KEY, "first", (F.col("first") + min_words).alias("end"))
    return settled.unionByName(matched).groupBy(*KEY).agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 35) -> DataFrame:
    """Every document without the passages that also start anywhere else.

    A passage is a run of at least ``min_words`` words, white space ignored. All its occurrences
    go, the first included; what repeats is judged on the input. Returns ``doc_id, n_words,
    n_removed, text``, the kept words joined by one space. A null text is empty, shorter texts
    stay, and a repeated row repeats its text, so both lose it.
    """
    if min_words < GRAM_WORDS:
        raise ValueError(f"min_words must be {GRAM_WORDS} at least")
    texts = docs.select(*document_key(id_col, text_col), F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    spans = repeated_spans(texts, min_words)

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, repeats in zip(text, spans):
            words = words_of(whole)
            gone = 0
            if repeats is not None and len(repeats):
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, [x["first"] for x in repeats], 1)
                np.add.at(steps, [x["end"] for x in repeats], -1)
                keep = np.cumsum(steps)[:-1] == 0
                gone = len(words) - int(keep.sum())
                words = [word for word, stays in zip(words, keep.tolist()) if stays]
            rows.append((len(words) + gone, gone, b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return (texts.join(spans, KEY, "left").select("doc_id", cut("text", "spans").alias("cut"))
            .select("doc_id", "cut.*"))
