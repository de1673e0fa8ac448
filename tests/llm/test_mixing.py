from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobmarket.llm import mixing
from jobmarket.llm.mixing import Recipe

SMALL = Recipe(block_words=16, shard_blocks=64)


def targets(sizes, weights, total, most):
    """Shares by weight; what a source can't take is shared anew."""
    out, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ and total > 1e-9:
        whole = sum(weights[s] for s in open_)
        give = {s: total * weights[s] / whole for s in open_}
        total = 0.0
        for s, words in give.items():
            out[s] += words
            if out[s] > most * sizes[s]:
                total += out[s] - most * sizes[s]
                out[s] = most * sizes[s]
        open_ = {s for s in open_ if out[s] < most * sizes[s]}
    return out


def sizes_of(rows):
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


def test_targets_and_words_taken(docs, rows):
    sizes = sizes_of(rows)
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    found = mixing.words_taken(docs, recipe=SMALL).collect()
    assert len(found) == len(rows)
    assert sorted({round(r.target, 3) for r in found}) == pytest.approx(sorted({round(t, 3) for t in expected.values()}), abs=0.01)
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    taken = defaultdict(int)
    for r in found:
        taken[r.source_size, r.target] += r.taken
    assert all(words == pytest.approx(target, rel=0.05, abs=16) for (_, target), words in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.words_taken(docs, recipe=SMALL).collect()))


def test_permutation_hits_every_index(spark):
    for size in (1, 2, 7, 64, 1000):
        found = [r[0] for r in spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), 24, F.lit("s"))).collect()]
        assert sorted(found) == list(range(size))
    assert found != sorted(found)


def test_mixed_documents_hold_the_words_taken(clashing, docs, rows):
    distinct = docs.dropDuplicates(["doc_id", "text"])
    counted = {r.doc_id: r.taken for r in mixing.words_taken(distinct, recipe=SMALL).filter("doc_id is not null").collect()}
    mixed = mixing.mix_documents(clashing.dropDuplicates(["doc_id", "text"]), recipe=SMALL)
    assert mixed.columns == clashing.columns
    words, texts = defaultdict(int), {r[0]: (r[1] or "").encode().split() for r in rows}
    for r in mixed.filter("doc_id is not null").collect():
        own = r.text.encode().split()
        words[r.doc_id] += len(own)
        assert set(own) <= set(texts[r.doc_id]) and r["key_a"] == "kept"
    assert {i: n for i, n in counted.items() if n} == dict(words)


def test_empty_tables(nothing, docs):
    assert mixing.words_taken(nothing).count() == 0 and mixing.mix_documents(nothing).count() == 0
    assert {r.taken for r in mixing.words_taken(docs.filter("text is null")).collect()} == {0}


def test_blocks_are_not_broadcast(docs):
    placed = mixing.place_documents(docs, "doc_id", "text", "source")
    spans = mixing.mix_spans(placed, mixing.source_targets(placed, SMALL), SMALL)
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin" in line and "block" in line for line in plan.splitlines())
