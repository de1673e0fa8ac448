import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from jobmarket.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}" for name in FIELDS])


def climb(nodes):
    """The root over (digest, members) nodes, with each member's siblings from the bottom up."""
    beside = {member: [] for _, members in nodes for member in members}
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i, (_, members) in enumerate(run):
                for member in members:
                    beside[member].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            parents.append((digest(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = parents
    return nodes[0][0], beside


def plain(rows):
    """``(id, leaf, subroot, root, path)`` of every row, worked out in memory."""
    order = lambda r: ("" if r["source"] is None else "=" + r["source"], r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))
    rows = sorted(rows, key=order)
    sources, inner = [], {}
    for _, group in groupby(enumerate(rows), key=lambda x: x[1]["source"]):
        members = [i for i, _ in group]
        subroot, beside = climb([(leaf(rows[i]), [i]) for i in members])
        sources.append((subroot, members))
        inner |= {i: (subroot, beside[i]) for i in members}
    root, above = climb(sources)
    return [(rows[i]["doc_id"], leaf(rows[i]), inner[i][0], root, inner[i][1] + above[i]) for i in inner]


def found(proofs):
    return sorted(((r.id, r.leaf, r.subroot, r.root, [(s.before, s.after) for s in r.path]) for r in proofs.collect()), key=repr)


def built(docs, **more):
    return manifest.build(docs, manifest.row_digest(*[F.col(name) for name in FIELDS]), **more)


def test_odd_rows_match_a_plain_tree(docs, clashing):
    expected = sorted(plain([r.asDict() for r in docs.collect()]), key=repr)
    assert found(manifest.proofs(built(docs))) == expected
    assert found(manifest.proofs(built(clashing))) == expected


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 28])
def test_every_size_of_a_tree(spark, count):
    rows = [{"doc_id": i, "source": "a", "lang": None, "n_chars": 1, "text": "x"} for i in range(count)] + [
        {"doc_id": 99, "source": None, "lang": "en", "n_chars": None, "text": ""}]
    docs = spark.createDataFrame([[r[name] for name in FIELDS] for r in rows], "doc_id long, source string, lang string, n_chars long, text string")
    assert found(manifest.proofs(built(docs))) == sorted(plain(rows), key=repr)


def test_chosen_rows_have_the_same_proofs(spark, docs):
    made = built(docs, carry={"size": F.length("text")})
    some = found(manifest.proofs(made, spark.createDataFrame([(3,), (17,), (900,), (None,), (12345,)], "id long")))
    assert {row[0] for row in some} == {3, 17, 900, None}
    assert some == [row for row in found(manifest.proofs(made)) if row[0] in (3, 17, 900, None)]
    assert {r.id: r.size for r in manifest.proofs(made).filter("id in (3, 900)").collect()} == {
        r.doc_id: r.size for r in docs.filter("doc_id in (3, 900)").select("doc_id", F.length("text").alias("size")).collect()}


def test_a_changed_row_gives_another_root(docs):
    made = built(docs)
    proofs = manifest.proofs(made)
    right = proofs.select((manifest.folded(F.col("leaf"), F.col("path")) == made.root).alias("same")).distinct().collect()
    wrong = proofs.select((manifest.folded(F.sha2("leaf", 256), F.col("path")) == made.root).alias("same")).distinct().collect()
    assert [r.same for r in right] == [True] and [r.same for r in wrong] == [False]


def test_empty_table(nothing):
    made = built(nothing)
    assert made.root is None
    assert manifest.proofs(made).count() == 0
