import random

import pandas as pd
from pyspark.sql import functions as F

from storeledger.operators import numbering
from storeledger.operators.numbering import (
    competition_rank,
    dense_rank,
    number_rows,
    number_sales,
    running_sum,
    top_dense_ranks,
)


def _values(n, seed):
    rng = random.Random(seed)
    return [(f"k{i:04d}", rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 8]), rng.choice([None, 10, 20])) for i in range(n)]


def test_number_rows_is_a_total_numbering(spark):
    rows = _values(500, 1)
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(7)
    out = number_rows(df, [F.col("a").asc_nulls_first(), F.col("k").asc()], "n").toPandas()
    expected = pd.DataFrame(rows, columns=["k", "a", "b"])
    expected["a_key"] = expected["a"].fillna(-1)
    expected = expected.sort_values(["a_key", "k"]).reset_index(drop=True)
    expected["n"] = range(1, len(expected) + 1)
    got = out.set_index("k")["n"].to_dict()
    assert got == expected.set_index("k")["n"].to_dict()


def test_dense_rank_matches_brute_force_with_ties_and_nulls(spark):
    rows = _values(400, 2)
    df = spark.createDataFrame(rows, "k string, a int, b int").repartition(5)
    out = {r.k: r.r for r in dense_rank(df, [F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last()], ["a", "b"], "r").collect()}
    # Brute force: distinct (a, b) sorted descending with NULLs last, numbered.
    def sort_key(v):
        a, b = v
        return (a is None, -(a or 0), b is None, -(b or 0))

    distinct = sorted({(a, b) for _, a, b in rows}, key=sort_key)
    rank_of = {v: i + 1 for i, v in enumerate(distinct)}
    assert out == {k: rank_of[(a, b)] for k, a, b in rows}


def test_top_dense_ranks_agree_with_full_ranking(spark):
    rows = _values(300, 3)
    df = spark.createDataFrame(rows, "k string, a int, b int")
    order = [F.col("a").desc_nulls_last()]
    full = {r.k: r.r for r in dense_rank(df, order, ["a"], "r").collect() if r.r <= 3}
    top = {r.k: r.r for r in top_dense_ranks(df, order, ["a"], "r", 3).collect()}
    assert top == full


def test_competition_rank_shares_lowest_rank(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 7), ("d", None), ("e", 9)], "k string, v int")
    out = {r.k: r.r for r in competition_rank(df, [F.col("v").asc_nulls_first()], ["v"], "r").collect()}
    assert out == {"d": 1, "a": 2, "b": 2, "c": 4, "e": 5}


def test_running_sum_matches_cumulative_sum(spark):
    rng = random.Random(4)
    rows = [(f"k{i:04d}", rng.choice([None, 1, 2, 3])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    out = {r.k: r.s for r in running_sum(df, [F.col("k").asc()], "v", "s").collect()}
    total, expected, seen = 0, {}, False
    for k, v in sorted(rows):
        if v is not None:
            total += v
            seen = True
        expected[k] = total if seen else None
    assert out == expected


def test_number_sales_handles_repeated_rows(spark):
    rows = [(1, "x")] * 5 + [(None, "y")] * 3 + [(2, None)]
    df = spark.createDataFrame(rows, "a int, b string")
    out = number_sales(df, ["a", "b"], "n").orderBy("n").collect()
    assert [r.n for r in out] == list(range(1, 10))
    assert [(r.a, r.b) for r in out] == [(None, "y")] * 3 + [(1, "x")] * 5 + [(2, None)]


def test_number_sales_spreads_a_hot_group(spark, monkeypatch):
    monkeypatch.setattr(numbering, "COPY_CHUNK", 4)
    rows = [(7, "hot")] * 23 + [(1, "cold")] * 2
    df = spark.createDataFrame(rows, "a int, b string")
    out = number_sales(df, ["a", "b"], "n")
    got = sorted((r.n, r.a) for r in out.collect())
    assert [n for n, _ in got] == list(range(1, 26))
    assert [a for _, a in got] == [1, 1] + [7] * 23


def test_numbering_of_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, [F.col("a")], "n").count() == 0
    assert dense_rank(df, [F.col("a")], ["a"], "r").count() == 0


def test_number_sales_moves_each_row_once(spark, monkeypatch):
    plans = []

    def write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return numbering.materialize(df)

    monkeypatch.setattr(numbering, "write_compressed", write, raising=False)
    df = spark.range(50).selectExpr("id % 7 a", "string(id) b")
    assert number_sales(df, ["a", "b"], "n").count() == 50
    assert [plan.count("Exchange") for plan in plans] == [1]
