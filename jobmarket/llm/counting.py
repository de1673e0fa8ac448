"""Token counts under a unigram vocabulary, by a Viterbi pass that keeps only score and count."""

from __future__ import annotations

import functools

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.common import text_of

MARK = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
CACHED_CHUNKS = 200_000
CACHED_CHARS = 64


class PieceCounter(dict):
    """Numbers of pieces of chunks of text; chunks seen before are kept up to a bound.

    A chunk runs from one space to the next. The piece boundaries are those of the best sum of
    scores. Of equal sums the one found first stays, which is the one with the longest last piece.
    A character without a piece costs ``UNKNOWN_PENALTY`` more than the worst piece and counts
    as its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(len(piece) for piece, _ in pieces)
        self.kept = self.longest + 4096
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, chunk: str) -> int:
        scores, counts = [0.0], [0]  # of the last places only, as far back as a piece can reach
        found = self.automaton.iter(chunk)  # at each end the longest match comes first
        at, match = next(found, (-1, None))
        for end, character in enumerate(chunk):
            best, count, single = None, 0, False
            while at == end:
                length, score = match
                total = scores[-length] + score
                single |= length == 1
                if best is None or total > best:
                    best, count = total, counts[-length] + 1
                at, match = next(found, (-1, None))
            if not single and (best is None or scores[-1] + self.unknown > best):
                best, count = scores[-1] + self.unknown, counts[-1] + len(character.encode())
            scores.append(best)
            counts.append(count)
            if len(scores) > self.kept:
                del scores[:-self.longest], counts[:-self.longest]
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = counts[-1]
        return counts[-1]

    def count(self, text: str) -> int:
        chunks = text.replace(MARK, " ").split(" ")
        # A text that starts with a space has that space as its first mark.
        return sum(map(self.__getitem__, [MARK + chunk for chunk in (chunks[1:] if chunks[0] == "" else chunks)]))


def read_pieces(spark: SparkSession, path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, control pieces left out."""
    row = spark.read.format("binaryFile").load(path).select("content").first()
    model = sentencepiece.SentencePieceProcessor(model_proto=bytes(row.content))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@functools.lru_cache(1)
def counter_of(shared) -> PieceCounter:
    return PieceCounter(shared.value)


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text", to: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of the whole text in ``to``; 0 for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter_of(shared).count)

    return docs.withColumn(to, count(text_of(text_col)))
