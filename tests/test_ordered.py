"""Generic ordered operators on small invented groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from gleaner.operators.ordered import dedupe, expand_urls, pair_by_position, trim_rows


def test_trim_rows(spark):
    df = spark.createDataFrame([(g, i) for g in ("a", "b") for i in range(5)] + [("c", 0)], "g string, i int")
    got = sorted((r.g, r.i) for r in trim_rows(df, ["g"], ["i"], head=1, tail=1).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]


def test_pair_by_position(spark):
    heads = spark.createDataFrame([(1, 10, "Golf"), (1, 30, "Tennis"), (2, 5, "Swim")], "p int, h_id int, head string")
    paras = spark.createDataFrame([(1, 20, "x"), (1, 40, "y"), (1, 50, "z")], "p int, q_id int, para string")
    got = sorted((r.p, r.head, r.para) for r in pair_by_position(heads, paras, ["p"], "h_id", "q_id").collect())
    assert got == [(1, "Golf", "x"), (1, "Tennis", "y")]


def test_dedupe_first_and_last(spark):
    df = spark.createDataFrame([("t1", 1, "a"), ("t1", 2, "b"), ("t2", 1, "c")], "k string, o int, v string")
    first = sorted((r.k, r.v) for r in dedupe(df, ["k"], [F.col("o")]).collect())
    last = sorted((r.k, r.v) for r in dedupe(df, ["k"], [F.col("o")], keep="last").collect())
    assert first == [("t1", "a"), ("t2", "c")]
    assert last == [("t1", "b"), ("t2", "c")]


def test_expand_urls(spark):
    df = spark.createDataFrame([("https://x.example.edu", 3)], "root string, n int")
    got = [r.page_url for r in expand_urls(df, "%s/list?page=%d", 1, count_col="n", args=["root"]).collect()]
    assert got == ["https://x.example.edu/list?page=1", "https://x.example.edu/list?page=2",
                   "https://x.example.edu/list?page=3"]
