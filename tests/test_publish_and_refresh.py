import json
import pathlib
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from storeledger.plans.reports import report_tables
from storeledger.sources.paths import create_file, read_text
from storeledger.sources.publish import ConflictError, Output, TableStore


def rows_of(df):
    """Rows as a multiset (NULLs included)."""
    return Counter(tuple(r) for r in df.collect())


def test_interrupted_publish_keeps_previous_set(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1,), (2,)], "v int")
    store.publish("ns", {"a": Output(first), "b": Output(first)})
    failing = spark.createDataFrame([("x",)], "s string").select(F.raise_error(F.lit("stop")).cast("int").alias("v"))
    with pytest.raises(Exception):
        store.publish("ns", {"a": Output(spark.createDataFrame([(9,)], "v int")), "b": Output(failing)})
    assert rows_of(store.read("ns", "a")) == Counter([(1,), (2,)])
    assert rows_of(store.read("ns", "b")) == Counter([(1,), (2,)])


def test_append_output_extends_without_rewriting(spark, scratch):
    store = TableStore(spark, scratch, catalog="")
    store.publish("ns", {"t": Output(spark.createDataFrame([(1,)], "v int"))})
    audit = store.publish("ns", {"t": Output(spark.createDataFrame([(2,)], "v int"), append=True)})
    assert audit.collect()[0].row_count == 2
    assert rows_of(store.read("ns", "t")) == Counter([(1,), (2,)])
    assert rows_of(spark.table("ns.t")) == Counter([(1,), (2,)])


def test_overlapping_appends_both_stay(spark, scratch):
    store = TableStore(spark, scratch)
    start = threading.Barrier(4)

    def append(value):
        for k in range(3):
            start.wait()
            store.publish("ns", {"t": Output(spark.createDataFrame([(10 * value + k,)], "v int"), append=True)})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(4)))
    assert rows_of(store.read("ns", "t")) == Counter((10 * v + k,) for v in range(4) for k in range(3))
    assert store.commit("ns").number == 12
    assert [store.commit("ns", n).tables["t"][1] for n in range(1, 13)] == list(range(1, 13))


def test_run_based_on_an_older_commit_publishes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    one = spark.createDataFrame([(1,)], "v int")
    read = store.commit("ns").number
    store.publish("ns", {"t": Output(one)})
    with pytest.raises(ConflictError):
        store.publish("ns", {"t": Output(one, append=True)}, based_on=read)
    assert store.read("ns", "t").count() == 1


def test_stores_keep_their_own_views(spark, scratch):
    first = TableStore(spark, f"{scratch}/a", catalog="one_")
    first.publish("own", {"t": Output(spark.createDataFrame([(1,)], "v int"))})
    other = spark.createDataFrame([(2,)], "v int")
    with pytest.raises(ValueError, match="belongs to"):
        TableStore(spark, f"{scratch}/b", catalog="one_").publish("own", {"t": Output(other)})
    TableStore(spark, f"{scratch}/b", catalog="two_").publish("own", {"t": Output(other)})
    assert (spark.table("one_own.t").first().v, spark.table("two_own.t").first().v) == (1, 2)


def test_a_file_is_created_once(spark, scratch):
    assert create_file(spark, f"{scratch}/x.json", "é")
    assert not create_file(spark, f"{scratch}/x.json", "other")
    assert read_text(spark, f"{scratch}/x.json") == "é"
    assert [p.name for p in pathlib.Path(scratch).iterdir() if not p.name.endswith(".crc")] == ["x.json"]
