from jobmarket.operators.components import connected


def test_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100)]
    star = [(200, i) for i in range(201, 260)]
    links = spark.createDataFrame([*chain, *star, (300, 300), (7, 6)], "a long, b long")
    found = sorted((r.node, r.root) for r in connected(links).collect())
    assert found == [(i, 0) for i in range(101)] + [(i, 200) for i in range(200, 260)]  # 300 is linked to nothing else
    assert connected(links.filter("a = 300")).count() == 0


def test_names(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("y", "x")], "a string, b string")
    assert sorted(map(tuple, connected(links).collect())) == [("a", "a"), ("b", "a"), ("c", "a"), ("x", "x"), ("y", "x")]
