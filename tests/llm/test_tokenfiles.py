import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmarket.llm import tokenfiles
from jobmarket.session import run_folder


@pytest.fixture(scope="module")
def vocabulary_file(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary(spark, vocabulary_file):
    return tokenfiles.read_vocabulary(spark, vocabulary_file)


def unpacked(ids):
    return [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]


def test_same_ids_as_the_library(vocabulary, library, monkeypatch):
    monkeypatch.setattr(tokenfiles, "KNOWN_WORDS", 500)
    encoder, draw = tokenfiles.WordEncoder(vocabulary), random.Random(8)
    spaces = [" ", " ", " ", "  ", "   ", "\n", " \n", "\n\n ", "\t", "\r\n", "\x1c", "\x85", "\xa0", "　", " 　", ""]
    words = ["don't", "I'LL", "größer", "naïve", "漢字", "ab12", "½²", "__x", "🙂🙂", "é", "<|endoftext|>", "...", "a", "'s", "the", "of"]
    for _ in range(200):
        texts = ["".join(draw.choice(draw.choice([spaces, words])) for _ in range(draw.randint(0, 12))) for _ in range(20)]
        assert [unpacked(ids) for ids in encoder.encode(texts)] == [library(text) for text in texts]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_files_hold_all_ids_in_order(spark, clashing, rows, vocabulary, library, encoding):
    path = run_folder(spark, "token-files")
    tokenfiles.write_tokens(clashing, path, vocabulary, 0, encoding=encoding)
    found = sorted(tokenfiles.read_tokens(spark, path).collect(), key=lambda row: row.start)
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode()))
    start = 0
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(found, ordered):
        assert (row.id, row.start, row.token_ids) == (doc_id, start, [*library(text or ""), 0])
        assert row.n_tokens == len(row.token_ids)
        start += row.n_tokens


def files(path):
    folder = f"{path.removeprefix('file:')}/tokens"
    return [pq.ParquetFile(os.path.join(folder, name)).metadata for name in os.listdir(folder) if name.endswith(".parquet")]


def test_layout_of_the_files(spark, vocabulary):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.repeat(F.col("id").cast("string"), 40)).alias("text"))
    used = {}
    for encoding in ("dictionary", "delta"):
        path = run_folder(spark, "token-files")
        tokenfiles.write_tokens(docs, path, vocabulary, 0, encoding=encoding, row_group_bytes=1 << 16, page_rows=100)
        columns = [meta.row_group(group).column(4) for meta in files(path) for group in range(meta.num_row_groups)]
        assert len(columns) > len(files(path))
        assert all(column.has_column_index and column.has_offset_index for column in columns)
        used[encoding] = {name for column in columns for name in column.encodings}
    assert any("DICTIONARY" in name for name in used["dictionary"]) and "DELTA_BINARY_PACKED" in used["delta"]


def test_readers_take_only_what_they_ask_for(spark, docs, vocabulary):
    path = run_folder(spark, "token-files")
    tokenfiles.write_tokens(docs, path, vocabulary, 0)
    plan = tokenfiles.read_tokens(spark, path).filter("id = 7").select("start", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "token_ids" not in plan
    assert "EqualTo(id,7)" in plan


def test_empty_table(spark, nothing, vocabulary):
    path = run_folder(spark, "token-files")
    tokenfiles.write_tokens(nothing, path, vocabulary, 0)
    assert tokenfiles.read_tokens(spark, path).count() == 0
