import hashlib
import string
from collections import defaultdict

from jobmarket.llm import exact

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(rows):
    found = defaultdict(list)
    for doc_id, text, *_ in rows:
        found[(text or "").translate(LOWER)].append(doc_id)
    return found


def largest(ids):
    return max(ids, key=lambda i: -1 if i is None else i)


def test_groups_match_a_plain_comparison(docs, rows):
    expected = sorted((str(i), str(largest(ids)), len(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups(rows).items() for i in ids)
    found = exact.duplicate_groups(docs, carry={"sha": exact.text_digest("text")}).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.sha) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups(rows)) and all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_text_stays_with_all_columns(clashing, rows):
    left = exact.drop_exact_duplicates(clashing)
    assert left.columns == clashing.columns
    found = left.collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(largest(ids)) for ids in groups(rows).values())
    assert {r["key_a"] for r in found} == {"kept"}


def test_a_crowded_filter_changes_nothing(docs, monkeypatch):
    expected = sorted(map(str, exact.duplicate_groups(docs).select("doc_id", "keep_id", "group_size").collect()))
    monkeypatch.setattr(exact, "PREFIX_CHARS", 1)
    monkeypatch.setattr(exact.occurs_again, "__defaults__", (64,))
    assert sorted(map(str, exact.duplicate_groups(docs).select("doc_id", "keep_id", "group_size").collect())) == expected


def test_empty_table(nothing):
    assert exact.duplicate_groups(nothing).count() == 0
    assert exact.drop_exact_duplicates(nothing).count() == 0
