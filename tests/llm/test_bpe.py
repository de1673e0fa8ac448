import os
import random
import struct

import pytest
import regex
import tiktoken

from jobmarket.llm import bpe


@pytest.fixture(scope="module")
def ranks(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")) as lines:
        return bpe.read_ranks(list(lines))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_same_ids_as_the_library(ranks, library):
    encoder, draw = bpe.Encoder(ranks), random.Random(4)
    spaces = [" ", "  ", "\n", "\n\n ", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "　", ""]
    words = ["don't", "I'LL", "größer", "naïve", "漢字", "ab12", "½²", "__x", "🙂🙂", "é", "<|endoftext|>", "...", "a", "'s"]
    for _ in range(3000):
        text = "".join(draw.choice(draw.choice([spaces, words])) for _ in range(draw.randint(0, 12)))
        assert ids(encoder.encode(text)) == library.encode_ordinary(text), repr(text)


def test_letters_are_those_of_the_pattern():
    letter = regex.compile(r"\p{L}")
    assert not [hex(c) for c in range(0x110000) if chr(c).isalpha() and not letter.match(chr(c))]


def test_joined_halves_are_the_whole_encoding(ranks, library):
    encoder, draw = bpe.Encoder(ranks), random.Random(9)
    for letters in ("a", "ab", "the and ing".replace(" ", ""), "-=", "äöü漢"):
        for size in (33, 64, 65, 700, 5000):
            text = "".join(draw.choices(letters, k=size))
            assert ids(encoder.encode(text)) == library.encode_ordinary(text)


def test_round_trip(clashing, rows, nothing, ranks, library):
    coded = bpe.decode(bpe.encode(clashing, "text", ranks), "token_ids", ranks)
    found = coded.collect()
    one_pass = bpe.encode_and_decode(clashing, "text", ranks)
    assert one_pass.columns == coded.columns
    assert one_pass.exceptAll(coded).isEmpty()
    assert len(found) == len(rows)
    for row in found:
        assert bytes(row.decoded).decode() == (row.text or "")
        assert ids(bytes(row.token_ids)) == library.encode_ordinary(row.text or "")
    assert bpe.encode(nothing, "text", ranks).count() == 0
