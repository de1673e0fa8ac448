"""Token files for training: the ids of all documents, in order, in Parquet.

A folder holds the table ``tokens``, one row per document with its ids as a list column, and the
small table ``shards``, which says where each file's ids begin in the whole. Ids are dictionary or
delta encoded. Row groups and pages have a set size and an index, so a reader takes the rows that it
wants, and counts and places without any ids.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from tokenizers import Tokenizer

from jobmarket.llm.common import text_of

# Split pattern of the byte-level vocabularies that these files are written with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of that pattern other than the space itself.
BREAKS = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
KNOWN_WORDS = 500_000
ROWS_AT_ONCE = 250
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


def read_vocabulary(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Bytes and ids of the tokens in a byte-level BPE file of the ``tokenizers`` library, special tokens left out."""
    content = spark.read.text(path, wholetext=True).first().value
    tokenizer = Tokenizer.from_str(content)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = {token: i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    merges = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in json.loads(content)["model"]["merges"]]
    if merges != sorted(merges):
        raise ValueError(f"the ids in {path} don't follow the order of the merges")
    # Such files write a byte that is no visible character as one of those from code point 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class WordEncoder:
    """Encodes texts word by word and keeps the ids of words seen before, up to a bound.

    A space before other text always starts a new match of the pattern. So words cut there encode
    alone. A word is kept without that space, and the first word of a text with a space that isn't its own.
    """

    def __init__(self, vocabulary: dict[bytes, int]):
        self.library = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        texts = [(" " + text).split(" ")[1:] for text in texts]
        for words in texts:
            words[0] = " " + words[0]
        new = set().union(*texts).difference(self.known)
        loose = {word for word in new if word[:1] in BREAKS}  # white space after a space belongs to the word before
        if loose:
            texts = [words if loose.isdisjoint(words) else self.joined(words) for words in texts]
            new = set().union(*texts).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = set().union(*texts)
        self.learn(list(new))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in texts]

    @staticmethod
    def joined(words: list[str]) -> list[str]:
        parts = [[words[0]]]
        for word in words[1:]:
            if word[:1] in BREAKS:
                parts[-1].append(word)
            else:
                parts.append([word])
        return [" ".join(part) for part in parts]

    def learn(self, words: list[str]) -> None:
        first = [word for word in words if word[:1] == " "]
        for word in first:
            self.known[word] = np.array(self.library.encode_ordinary(word[1:]), "<i4").tobytes()
        words = [word for word in words if word[:1] != " "]
        ids = self.library.encode_to_numpy("".join([f" {word}" for word in words]), disallowed_special=())
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = [0, *(4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 4).tolist()]
        packed = ids.astype("<i4").tobytes()
        self.known.update(zip(words, [packed[a:b] for a, b in zip(cuts, cuts[1:])]))


@functools.lru_cache(1)
def encoder_of(shared) -> WordEncoder:
    return WordEncoder(shared.value)


def write_tokens(docs: DataFrame, path: str, vocabulary: dict[bytes, int], end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 encoding: str = "dictionary", row_group_bytes: int = 64 << 20, page_rows: int = 5_000) -> None:
    """Writes the ids of every document, each ended by ``end_id``, to the new folder ``path``.

    Documents are in ascending order of ``id_col``, a null id first and equal ids by text. Texts are
    encoded whole and without special tokens; a null text is empty. ``encoding`` is ``dictionary`` or
    ``delta``. Larger row groups pack better, smaller ones need less memory to write and to read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary
    end = np.array([end_id], "<i4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                packed = [ids + end for ids in encoder_of(shared).encode(part.column(1).to_pylist())]
                ends = np.cumsum([0, *[len(ids) // 4 for ids in packed]])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(part), shard, "int32")), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), ids],
                    names=["id", "shard", "start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    ordered = (docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    schema = StructType([ordered.schema["id"]]).add("shard", IntegerType()).add("start", LongType()).add("n_tokens", LongType())
    tokens = ordered.mapInArrow(rows, schema.add("token_ids", ArrayType(IntegerType())))
    layout = {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows} | ENCODINGS[encoding]
    tokens.write.options(**layout).parquet(f"{path}/tokens")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    (docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"), F.min("id").alias("first_id"))
     .withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .write.parquet(f"{path}/shards"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, token_ids`` of every document; ``start`` counts the ids of all before it.

    Columns that are not selected are not read, and a filter on ``id`` skips files, row groups and pages.
    """
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    return (spark.read.parquet(f"{path}/tokens").join(shards, "shard")
            .select("id", (F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "token_ids"))
