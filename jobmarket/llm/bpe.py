"""Byte-level BPE encoding and decoding by tree reduction.

A sequence of tokens is a BPE encoding exactly if every two neighbours in it are the encoding of
their joined bytes. So encodings of neighbouring parts can be joined: only tokens near the seam
change, and they have settled once the pairs at both ends of the re-encoded window pass that test.
A long piece is halved down to leaves, and the leaves' encodings are joined up the tree.
"""

from __future__ import annotations

import base64
import functools
import re
import struct

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import text_of

# Split pattern of the tokenizers that use these rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space. No match of the pattern goes on past it, so it cuts a text into chunks that encode alone.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
LEAF_BYTES = 32
CACHED_PIECES = 200_000
CACHED_CHARS = 64


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ids from the lines of a rank file: base64 of the bytes, then the id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


class Encoder(dict):
    """Encodes texts; as a dict it keeps the packed ids of pieces seen before, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.pieces = regex.compile(PATTERN).findall
        self.fits = functools.lru_cache(1 << 16)(self._fits)

    def __missing__(self, chunk: str) -> bytes:
        if not chunk.lstrip(" ").isalpha():  # letters after at most one space are one piece
            pieces = self.pieces(chunk)
            if len(pieces) > 1:  # only pieces are kept: words recur far more often than words with their punctuation
                return b"".join([self[piece] for piece in pieces])
        ids = [self.ranks[token] for token in self.piece(chunk.encode())]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))

    def piece(self, data: bytes) -> list[bytes]:
        """Tokens of one match of the pattern; a match that is a token stays whole."""
        return [data] if data in self.ranks else self.tree(data)

    def tree(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a short run of bytes: the leftmost pair of lowest rank is merged until none is left."""
        rank, none = self.ranks.get, 1 << 32
        tokens = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            at = pairs.index(best)
            tokens[at:at + 2] = [tokens[at] + tokens[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(tokens[at - 1] + tokens[at], none)
            if at < len(pairs):
                pairs[at] = rank(tokens[at] + tokens[at + 1], none)
        return tokens

    def _fits(self, left: bytes, right: bytes) -> bool:
        return self.merge(left + right) == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours: a window over the seam grows on each side until it has settled there."""
        if self.fits(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            window = self.merge(b"".join(left[-before:] + right[:after]))
            settled = before == len(left) or self.fits(left[-before - 1], window[0])
            ends = after == len(right) or self.fits(window[-1], right[after])
            if settled and ends:
                return left[:len(left) - before] + window + right[after:]
            before, after = before * (1 if settled else 2), after * (1 if ends else 2)


def read_rank_file(docs: DataFrame, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file, read by Spark so that it may lie in any store."""
    return read_ranks([row.value for row in docs.sparkSession.read.text(path).collect()])


def encode(docs: DataFrame, text_col: str, ranks: dict[bytes, int], to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole text in ``to``, packed as little-endian unsigned
    32-bit integers. No special tokens; a null text is empty and has none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # as large as the vocabulary

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(encoder_of(shared).encode)

    return docs.withColumn(to, ids(text_of(text_col)))


@functools.lru_cache(1)
def encoder_of(shared) -> Encoder:
    return Encoder(shared.value)


def decode(docs: DataFrame, ids_col: str, ranks: dict[bytes, int], to: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that packed token ids stand for in ``to``; null ids give none."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def data(packed: pd.Series) -> pd.Series:
        return packed.map(functools.partial(bytes_of, tokens_of(shared)))

    return docs.withColumn(to, data(F.coalesce(F.col(ids_col), F.lit(b""))))


def encode_and_decode(docs: DataFrame, text_col: str, ranks: dict[bytes, int], ids_to: str = "token_ids", data_to: str = "decoded") -> DataFrame:
    """``encode``, then ``decode`` of the ids, in one pass over the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, data binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        packed = texts.map(encoder_of(shared).encode)
        return pd.DataFrame({"ids": packed, "data": packed.map(functools.partial(bytes_of, tokens_of(shared)))})

    return (docs.withColumn(ids_to, both(text_of(text_col)))
            .withColumns({ids_to: F.col(ids_to)["ids"], data_to: F.col(ids_to)["data"]}))


@functools.lru_cache(1)
def tokens_of(shared) -> dict[int, bytes]:
    return {rank: token for token, rank in shared.value.items()}


def bytes_of(tokens: dict[int, bytes], ids: bytes) -> bytes:
    return join_tree([tokens[i] for i in memoryview(ids).cast("I")])


def join_tree(parts: list[bytes]) -> bytes:
    """Concatenation up a tree of runs of tokens."""
    while len(parts) > 1:
        parts = [b"".join(parts[i:i + 1024]) for i in range(0, len(parts), 1024)]
    return parts[0] if parts else b""


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
