"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Links are pairs of fingerprints that differ in few bits. With the 64 bits cut into more blocks
than bits may differ, some blocks of every linked pair are equal. So each choice of equal blocks
puts these in front and deals the fingerprints out by them. Many fingerprints with the same ones
are dealt out again by parts of the other bits, of which one is equal too. A task then holds the
tries of its dealt values and walks pairs of nodes down together: it adds up the bits in which the nodes
differ and drops a pair as soon as the sum passes the limit.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import document_key, stored, text_of
from jobmarket.operators.components import connected

HASH_SEED = 42
BLOCKS = 6
PAIRS_AT_ONCE = 1 << 18
LARGE_GROUP = 20_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The bits set in over half of the hashes of the text's shingles, as a signed 64-bit number."""
    joined = b" ".join(text.encode().lower().split())  # both treat ASCII only
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *(gap + 1 for gap in gaps)]
    ends = [*gaps, len(joined)][shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, key_a, key_b, fingerprint`` of every document."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), *document_key(id_col, text_col), of(text_of(text_col)).alias("fingerprint"))


def block_orders(blocks: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each choice of ``blocks - max_bits`` equal blocks: their bits, and all blocks in the
    order that puts them first, each as (lowest bit, width)."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(low, high - low) for low, high in itertools.pairwise(edges)]
    chosen = itertools.combinations(range(blocks), blocks - max_bits)
    return [(sum(parts[i][1] for i in equal), [parts[i] for i in equal] + [p for i, p in enumerate(parts) if i not in equal])
            for equal in chosen]


def reorder(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The blocks of every value put into another order, the first one on top."""
    out = np.zeros_like(values)
    for low, width in order:
        out = (out << np.uint64(width)) | ((values >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def mask(bits: list[int]) -> Column:
    """A signed 64-bit number with these bits set."""
    return F.lit(int(np.uint64(sum(1 << bit for bit in bits)).view("int64"))).cast("long")


def deal(prints: DataFrame, orders: list[tuple[int, list[tuple[int, int]]]], max_bits: int, large_group: int) -> DataFrame:
    """``fingerprint, choice, top, part``: linked values agree in the last three at least once.

    ``top`` holds the equal blocks of a choice. Values in a group of more than ``large_group`` come once
    for each of ``max_bits + 1`` parts of their other bits: linked ones differ in fewer parts than that.
    """
    tops, parts = [], []
    for number, (equal_bits, order) in enumerate(orders):
        bits = [bit for low, width in order for bit in range(low, low + width)]
        tops.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(mask(bits[:equal_bits])).alias("top")))
        parts.append(F.array(*[mask(bits[equal_bits + i::max_bits + 1]) for i in range(max_bits + 1)]))
    dealt = prints.select("fingerprint", F.inline(F.array(*tops)))
    large = stored(dealt.groupBy("choice", "top").count().filter(F.col("count") > large_group)
                   .select("choice", "top", F.get(F.array(*parts), "choice").alias("masks")), "large-groups")
    again = F.transform("masks", lambda x: F.struct(x.alias("mask"), F.col("fingerprint").bitwiseAND(x).alias("bits")))
    return (dealt.join(large, ["choice", "top"], "left")
            .select("fingerprint", "choice", "top", F.explode_outer(again).alias("part")))


class Forest:
    """Sets of positions that links join, each named by its smallest position."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.root, a, b)
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def linked(values: np.ndarray, equal_bits: int, max_bits: int) -> np.ndarray:
    """For each of the sorted distinct ``values`` the first one that links lead to.

    Links are pairs that agree in the top ``equal_bits`` and differ in ``max_bits`` at most. A
    node of the trie is a range of ``values`` with a common prefix. Pairs of nodes wait on a
    stack in bounded portions, so memory follows the number of values.
    """
    forest = Forest(len(values))
    tops = values >> np.uint64(64 - equal_bits)
    low = np.flatnonzero(np.r_[True, tops[1:] != tops[:-1]])
    high = np.r_[low[1:], len(values)]
    many = high - low > 1
    start = np.stack([low[many], high[many], low[many], high[many], np.zeros(many.sum(), np.int64)])
    stack = [(equal_bits, start)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, half:]), (depth, pairs[:, :half])]
            continue
        # Two leaves are compared at once instead of bit by bit.
        leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0][leaves], pairs[2][leaves]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        forest.join(a[near], b[near])
        pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        shift = np.uint64(63 - depth)
        middle = [np.searchsorted(values, ((values[lo] >> shift) | np.uint64(1)) << shift) for lo in (pairs[0], pairs[2])]
        sides = [((pairs[0], middle[0]), (middle[0], pairs[1])), ((pairs[2], middle[1]), (middle[1], pairs[3]))]
        same = pairs[0] == pairs[2]
        below = []
        for i, j in itertools.product((0, 1), repeat=2):
            child = np.stack([*sides[0][i], *sides[1][j], pairs[4] + (i != j)])
            alone = same & (i == j) & (child[1] - child[0] < 2)  # a leaf with itself
            keep = (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= max_bits) & ~alone & ~(same & (i > j))
            below.append(child[:, keep])
        below = np.concatenate(below, axis=1)
        if below.shape[1]:
            stack.append((depth + 1, below))
    return forest.root


def near_links(prints: DataFrame, max_bits: int, blocks: int = BLOCKS, values_per_task: int = 100_000,
               large_group: int = LARGE_GROUP) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values within ``max_bits`` bits.

    A set of values that all link to each other gives one link for each value, not one for each
    pair.
    """
    orders = block_orders(blocks, max_bits)
    tasks = max(1, prints.count() * len(orders) // values_per_task)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for number, part in group.groupby("choice"):
            equal_bits, order = orders[number]
            original = part["fingerprint"].drop_duplicates().to_numpy("int64").view("uint64")
            values = reorder(original, order)
            sort = np.argsort(values)
            roots = linked(values[sort], equal_bits, max_bits)
            own = original[sort].view("int64")
            moved = roots != np.arange(len(roots))
            found.append(pd.DataFrame({"a": own[moved], "b": own[roots[moved]]}))
        return pd.concat(found)

    task = F.pmod(F.xxhash64("choice", "top", "part"), F.lit(tasks))
    return (deal(prints, orders, max_bits, large_group).select("choice", "fingerprint", task.alias("task"))
            .groupBy("task").applyInPandas(join, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and the group of near duplicates that it belongs to.

    Returns ``doc_id, key_a, key_b, fingerprint, component_id, first_a, first_b``. Groups are what
    links between fingerprints that differ in ``max_bits`` bits at most lead to. ``component_id``
    is the smallest id in the group (null if all are), and ``first_a, first_b`` is the key of one
    document with that id, the same for the whole group. Texts without words have fingerprint 0
    and are linked like others. A null text is empty; repeated rows share a group.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key_a", "key_b")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = connected(near_links(distinct, max_bits))
    members = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    # Stored, so that the join below shuffles both sides itself and can split a very large group.
    groups = stored(members.groupBy("root").agg(F.min("first").alias("first")), "near-duplicate-groups")
    named = members.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return prints.join(named, "fingerprint").select(
        "doc_id", "key_a", "key_b", "fingerprint", F.col("first.doc_id").alias("component_id"),
        F.col("first.key_a").alias("first_a"), F.col("first.key_b").alias("first_b"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat both id and text count as one document.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    key = ["key_a", "key_b"]
    stay = found.filter("key_a = first_a and key_b = first_b").select(*key).distinct()
    rows = docs.select(F.struct("*").alias("row"), *document_key(id_col, text_col))
    return rows.join(stay, key).dropDuplicates(key).select("row.*")
