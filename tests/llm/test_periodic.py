import random

import pytest

from jobmarket.llm import periodic


def plain(words, least):
    """Every lag against every word, then the shortest period of each stretch."""
    runs = {}
    for lag in range(1, len(words) // 2 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(least, 2 * lag):
                runs.setdefault((at - lag, end - at + lag), lag)
            at = end + 1
    return sorted(((start, length, lag) for (start, length), lag in runs.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, lag in runs for i in range(start + lag, start + length)}
    return b" ".join(word for i, word in enumerate(words) if i not in gone).decode()


@pytest.mark.parametrize("least", [2, 3, 12])
def test_random_words_match_a_plain_scan(least):
    draw = random.Random(least)
    for _ in range(600):
        letters = draw.choice(["a", "ab", "abc", "abcdefgh"])
        words = draw.choices(letters, k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            block = words[:draw.randint(1, 40)] or ["z"]
            words += (block * 4)[:draw.randint(1, 100)] + draw.choices(letters, k=draw.randint(0, 3))
        words = [word.encode() for word in words]
        assert periodic.runs_of(words, least) == plain(words, least)


def test_long_periods_match_a_plain_scan():
    draw = random.Random(3)
    for size in (300, 700, 1500):
        for vocabulary in (2, 30, 10_000):
            block = [str(draw.randrange(vocabulary)).encode() for _ in range(size // 3)]
            words = [b"x"] * 30 + block + block + block[:size // 7] + [b"y"] + block[:40] * 5
            assert periodic.runs_of(words, 12) == plain(words, 12)


def test_words_of_a_rule():
    """Fibonacci words are full of overlapping runs."""
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 900:
        a, b = b, b + a
    assert periodic.runs_of(b, 12) == plain(b, 12)


def test_a_text_of_one_word_is_one_run():
    assert periodic.runs_of([b"same"] * 300_000, 12) == [(0, 300_000, 1)]


def test_odd_rows(clashing, rows, nothing):
    found = periodic.periodic_runs(clashing).collect()
    assert len(found) == len(rows)
    assert {"kept"} == {row.key_a for row in found}
    for row in found:
        words = (row.text or "").encode().split()
        runs = plain(words, 12) if len(words) < 1000 else periodic.runs_of(words, 12)
        assert [tuple(run) for run in row.periodic.runs] == runs
        assert row.periodic.text == collapsed(words, runs)
    assert any(row.periodic.runs for row in found)
    assert periodic.periodic_runs(nothing).count() == 0
