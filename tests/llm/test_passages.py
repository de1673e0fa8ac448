from collections import Counter

import pytest

from jobmarket.llm import passages


def plain(rows, size):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    windows = Counter(tuple(words[i:i + size]) for _, words in texts for i in range(len(words) - size + 1))
    out = []
    for doc_id, words in texts:
        gone = {i + j for i in range(len(words) - size + 1) if windows[tuple(words[i:i + size])] > 1 for j in range(size)}
        out.append((str(doc_id), len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


def found(docs, size):
    return sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs, min_words=size).collect())


@pytest.mark.parametrize("size", [8, 35])
def test_odd_rows_match_a_plain_count(docs, rows, size):
    expected = plain(rows, size)
    assert found(docs, size) == expected
    assert any(0 < removed < words for _, words, removed, _ in expected)


def test_different_partners_on_each_side(spark):
    """Passages that overlap in one document but repeat in different others."""
    words = [f"w{i}" for i in range(300)]
    cut = lambda a, b: " ".join(words[a:b])
    rows = [(1, cut(0, 300)), (2, "x " + cut(20, 80) + " y"), (3, cut(60, 110)), (4, cut(100, 134)), (5, cut(130, 165)), (6, cut(150, 300)), (7, cut(200, 240)),
            (8, cut(0, 40) + " " + cut(0, 40)), (9, " ".join(["a", "b"] * 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs, 35) == plain(rows, 35)


def test_empty_table(nothing):
    assert passages.remove_repeated_passages(nothing).count() == 0
