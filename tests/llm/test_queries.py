"""The digests and counts that the corpus jobs return, against plain calculations over the odd tables."""

from __future__ import annotations

import hashlib
import os
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobmarket.llm import queries


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def test_exact_duplicates(spark, odd, texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[hashlib.sha256(text.translate(lower).encode()).hexdigest()].append(doc_id)
    expected = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    rows = queries.exact_duplicates(spark, odd).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == expected


def test_shard_assignment(spark, odd, texts):
    rows = queries.shard_assignment(spark, odd).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for row in rows:
        assert row.law == "key" and row.grown_shard in (row.shard, queries.SHARDS)
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(queries.SHARDS))


def test_page_archives(spark, odd):
    pages = {row.page_id: (row.html or "").encode() for row in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    holder = {}
    for page_id, html in pages.items():
        holder[html] = max(page_id, holder.get(html, page_id))
    expected = set()
    for page_id, html in pages.items():
        refers = holder[html] if len(html) >= 1000 and holder[html] != page_id else None
        expected.add((page_id, len(html), hashlib.sha1(html).hexdigest(), "response" if refers is None else "revisit", refers))
    assert {tuple(row) for row in queries.page_archives(spark, odd).collect()} == expected


def test_token_files(spark, odd, texts, tokenizers):
    library, start, expected = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json")), 0, set()
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(row) for row in queries.token_files(spark, odd).collect()} == expected
