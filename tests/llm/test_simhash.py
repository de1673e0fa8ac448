import random

import numpy as np
import xxhash

from jobmarket.llm import simhash
from jobmarket.operators.components import connected


def plain_print(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_roots(values, max_bits):
    """Components by comparing all pairs."""
    root = {v: v for v in values}
    def top(v):
        while root[v] != v:
            v = root[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


def test_fingerprints(rows):
    for _, text, *_ in rows:
        assert simhash.fingerprint(text or "", 4) % (1 << 64) == plain_print(text)


def test_trie_join_finds_every_link():
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(150)}
    for value in list(values)[:60]:
        for _ in range(4):
            value ^= sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 5)))
            values.add(value)
    values = sorted(values)
    forest = simhash.Forest(len(values))
    place = {v: i for i, v in enumerate(values)}
    for equal_bits, order in simhash.block_orders(6, 4):
        moved = simhash.reorder(np.array(values, np.uint64), order)
        assert len(set(moved.tolist())) == len(values)
        sort = np.argsort(moved)
        forest.join(sort, sort[simhash.linked(moved[sort], equal_bits, 4)])
    assert {v: values[forest.root[place[v]]] for v in values} == plain_roots(values, 4)


def test_groups_match_all_pairs(docs, rows, nothing):
    prints = {(r[0], r[1]): plain_print(r[1]) for r in rows}
    roots = plain_roots(sorted(set(prints.values())), 4)
    smallest = {}
    for (doc_id, _), value in prints.items():
        if doc_id is not None:
            smallest[roots[value]] = min(doc_id, smallest.get(roots[value], doc_id))
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    expected = sorted((str(r[0]), prints[r[0], r[1]], str(smallest.get(roots[prints[r[0], r[1]]]))) for r in rows)
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in found) == expected
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(clashing):
    left = simhash.drop_near_duplicates(clashing)
    assert left.columns == clashing.columns
    groups = simhash.near_duplicates(clashing).select("first_a", "first_b").distinct().count()
    assert left.count() == groups


def test_large_groups_are_dealt_again(spark):
    draw = random.Random(5)
    same = draw.getrandbits(64)
    values = {same ^ (draw.getrandbits(30) << draw.choice([0, 17, 34])) for _ in range(300)}
    for value in list(values)[:100]:
        values.add(value ^ sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 5))))
    signed = {value: value - (value >> 63 << 64) for value in values}
    prints = spark.createDataFrame([(value,) for value in signed.values()], "fingerprint long")
    expected = plain_roots(sorted(values), 4)
    for large_group in (5, 10_000):
        found = {r.node: r.root for r in connected(simhash.near_links(prints, 4, values_per_task=500, large_group=large_group)).collect()}
        pairs = {(found.get(signed[value], signed[value]), expected[value]) for value in values}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
