"""Small documents with the odd cases that every corpus operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that a caller might have and that the operators use themselves.
CLASHING = ["key_a", "row", "start", "shard", "count", "fingerprint", "_digest"]


def made_up_texts(seed: int = 5) -> list[str]:
    """Texts made up for these tests: random words, copies, near copies, shared passages, white space."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeÉñ漢", k=draw.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts = ["\n".join(line(draw.randint(1, 30)) for _ in range(draw.randint(1, 12))) for _ in range(40)]
    passage = "\n".join(line(20) for _ in range(4))
    texts += [f"{line(30)}\n{passage}\n{line(draw.randint(3, 50))}" for _ in range(6)]
    texts += [texts[3], texts[3].upper(), texts[3], texts[4] + " end", texts[4].replace(" ", "  "), texts[5].swapcase()]
    texts += [" ".join(["same"] * 90), "", " \n\t ", "one", "two words", "a\x00b \x1c c\x85d\xa0e", line(4000), "x" * 3000 + " y"]
    return texts


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    texts = made_up_texts()
    out = [(i, text, "en", f"s{i % 5}" if i % 7 else None, len(text)) for i, text in enumerate(texts)]
    return [*out, (900, None, None, None, None), (901, None, "en", "s1", 0), out[3], out[3], (None, texts[9], "en", "s2", 1),
            (None, "only here, without an id " * 3, None, "s2", 1)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def clashing(docs):
    """The table with further columns whose names the operators use themselves."""
    from pyspark.sql import functions as F
    return docs.withColumns({name: F.lit("kept") for name in CLASHING})


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
