import random

import numpy as np

from jobmarket.llm import quality


def test_counts_of_a_text():
    text = "a b c d\na b c e\n\n  \na b c e\nf#*  <g>"  # made up for this test
    n_words, chars, symbols, lines, repeated = quality.count_rules(text)
    assert (n_words, chars, symbols, lines) == (14, 18, 4, 1)
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    assert repeated == len(covered)
    assert quality.count_rules("") == (0,) * 5


def test_repeats_match_a_plain_count():
    draw = random.Random(3)
    for _ in range(200):
        words = draw.choices("abc", k=draw.randint(0, 25))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.count_rules(" ".join(words))[4] == len(covered)


def test_forest_isolates_outliers():
    draw = np.random.default_rng(0)
    common, odd = draw.normal(0, 1, (2000, 3)), draw.normal(8, 1, (40, 3))
    points, good = np.vstack([common, odd]), np.r_[np.ones(2000, bool), np.zeros(40, bool)]
    forest = quality.IsolationForest.grow(common, space=points).calibrate(points, good, max_loss=0.01)
    assert (forest.score(odd) > forest.threshold).mean() > 0.95
    assert (forest.score(draw.normal(0, 1, (1000, 3))) <= forest.threshold).mean() > 0.97


def test_held_out_labels(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    forest = quality.fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.judge(docs, forest).join(labels.filter("doc_id % 2 = 1"), "doc_id").select("quality", "rules.*").toPandas()
    judged = judged[~judged["base_failed"]]
    good = judged["quality"] == 1
    assert judged["kept"][good].mean() > 0.97
    assert judged["kept"][~good].mean() < 0.4


def test_odd_rows_and_no_labels(clashing, rows, nothing, spark):
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    assert quality.fit_quality(clashing, labels) is None
    found = quality.judge(clashing, None)
    assert found.columns == [*clashing.columns, "rules"] and found.count() == len(rows)
    assert not found.filter("text is null").select("rules.kept").first().kept
    assert quality.judge(nothing, None).count() == 0
