import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from jobmarket.llm import counting


def reference(pieces, text):
    """The count of the tokenizers library's unigram model; unknown characters as their bytes."""
    vocabulary = [("<unk>", 0.0), *pieces]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    found = tokenizer.encode(text, add_special_tokens=False)
    characters = text if text.startswith((" ", "▁")) else " " + text
    return sum(len("".join(characters[a:b]).replace("▁", "_").encode()) if i == 0 else 1 for i, (a, b) in zip(found.ids, found.offsets))


def test_ties_and_unknown_characters():
    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("aa", -4.0), ("ab", -4.0), ("▁a", -5.0), ("aab", -6.0), ("c", -1.0), ("ba", -3.0)]
    counter, draw = counting.PieceCounter(pieces), random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choices("aaabbc d", k=draw.randint(0, 12)))
        known = text.replace("d", "c")
        assert counter.count(known) == reference(pieces, known), known
    assert counter.count("ad漢") == 1 + 1 + 3


def test_long_texts_without_spaces():
    pieces = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -3.5), ("bab", -4.5), ("▁a", -5.0)]
    text = "".join(random.Random(4).choices("ab", k=30_000))
    assert counting.PieceCounter(pieces).count(text) == reference(pieces, text)


def test_counts_match_the_library(spark, clashing, rows, nothing, tokenizers):
    pieces = counting.read_pieces(spark, os.path.join(tokenizers, "piece_bpe_32k.model"))
    found = counting.count_tokens(clashing, pieces)
    assert found.count() == len(rows)
    known = {piece for piece, _ in pieces if len(piece) == 1} | {" "}
    counter = counting.PieceCounter(pieces)
    for r in found.collect():
        assert r.n_tokens == counter.count(r.text or "")
        text = "".join(character for character in r.text or "" if character in known)
        assert counter.count(text) == reference(pieces, text), r.doc_id
    assert counting.count_tokens(nothing, pieces).count() == 0
