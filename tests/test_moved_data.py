"""What moves between tasks: digests instead of whole sales, and keys as bytes."""

import datetime
import decimal
import time

import pytest
from pyspark.sql import functions as F
from storeledger.functions.keys import packed_key
from storeledger.operators.numbering import materialize, write_compressed
from storeledger.operators.relational import mark_copies, mark_members
from storeledger.plans import audits, baskets, graph, master_keys, privacy, reports, star
from storeledger.plans.inputs import LazyStar
from storeledger.schemas import ENTITIES, PRODUCT, WIDE_NAMES, WIDE_SCHEMA
from storeledger.sources import publish
from storeledger.sources.publish import Output, TableStore


def sale(**values):
    return tuple(values.get(name) for name in WIDE_NAMES)


def test_rows_with_a_copy_are_marked(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, None), (2, None), (2, "b")]
    marked = mark_copies(spark.createDataFrame(rows, "n int, word string"), "copied")
    found = sorted((tuple(r) for r in marked.collect()), key=str)
    assert found == sorted([(n, word, (n, word) in rows[:4]) for n, word in rows], key=str)


def test_only_copies_are_grouped(spark, monkeypatch):
    rows = [sale(id=1, store_city="Oslo")] * 3 + [sale(id=i) for i in range(2, 20)] + [sale()] * 2
    wide = spark.createDataFrame(rows, WIDE_SCHEMA)
    marked = []
    monkeypatch.setattr(audits, "mark_copies", lambda *a: marked.append(mark_copies(*a)) or marked[-1])
    assert {(r.id, r.store_city, r.copies) for r in audits.duplicate_sale_rows_from(wide).collect()} == {
        (1, "Oslo", 3),
        (None, None, 2),
    }
    kept = audits.deduplicate_sales_wide_from(wide)
    assert sorted(map(str, kept.collect())) == sorted(map(str, wide.distinct().collect()))
    assert [m.where("copied").count() for m in marked] == [5, 5]


def test_first_sale_of_equal_sales_has_the_lowest_key(spark, monkeypatch):
    cities = ["Oslo", "Bergen", "Turku", "Vaasa"]
    rows = [sale(id=1, product_name="Bowl", store_city=c, product_description=c) for c in cities]
    keyed = star.keyed_sales(spark.createDataFrame(rows, WIDE_SCHEMA))
    orders, first_by_order = [], star.first_by_order
    monkeypatch.setattr(star, "first_by_order", lambda *a: orders.append(a[2]) or first_by_order(*a))
    product = star.dim_products(keyed).first()
    assert product.description == keyed.orderBy("store_key").first().store_city
    assert product.product_key == keyed.first().product_key
    assert not {e.key for e in ENTITIES if e != PRODUCT} & set(orders[0])


def test_reports_keep_keys_as_bytes_until_they_are_done(spark, data_dir, monkeypatch):
    lazy = LazyStar(spark, f"{data_dir}/sf0.001")
    kept, materialize = [], reports.materialize
    monkeypatch.setattr(reports, "materialize", lambda df: kept.append(df.schema) or materialize(df))
    built = reports.report_tables(star.dimensions(lazy.keyed) | {"fact_sales": lazy.facts})
    assert kept and all(schema[name].dataType.typeName() == "binary" for schema in kept for name in schema.names if name.endswith("_key"))
    keys = lazy.facts.select("product_key").distinct()
    assert built["report_product_sales"].select("product_key").exceptAll(keys).isEmpty()
    assert built["report_product_sales"].where(F.length("product_key") == 64).count() == keys.count()


def test_products_are_paired_by_keys_as_bytes(spark, data_dir, monkeypatch):
    sold, pair = [], baskets.also_bought
    monkeypatch.setattr(baskets, "also_bought", lambda fact: sold.append(fact) or pair(fact))
    found = baskets.customers_also_bought(spark, f"{data_dir}/sf0.001")
    assert dict(found.dtypes)["product_key"] == dict(found.dtypes)["other_product_key"] == "string"
    assert dict(sold[0].dtypes)["product_key"] == "binary"


def test_written_tables_leave_no_shuffle_files(spark, scratch):
    def shuffle_files():
        held = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (held.apply(i).getName() for i in range(held.size())) if name.startswith("shuffle_")}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, was = shuffle_files(), spark.conf.get(setting)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    TableStore(spark, scratch).publish("ns", {"t": Output(counts, ("k",))})
    kept = [materialize(counts), write_compressed(counts)]
    # Spark removes them in the background.
    end = time.monotonic() + 20
    while shuffle_files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert [df.count() for df in kept] == [10, 10]
    assert spark.conf.get(setting) == was


def test_only_sales_of_expired_customers_are_moved(spark, monkeypatch):
    rows = [sale(id=i, sale_customer_id=i, sale_date=datetime.date(2020 + i, 1, 1)) for i in range(6)]
    marked = []
    monkeypatch.setattr(privacy, "mark_members", lambda *a: marked.append(mark_members(*a)) or marked[-1])
    found = privacy.without_expired_customers(spark.createDataFrame(rows, WIDE_SCHEMA))
    assert {r.id for r in found.collect() if r.sale_customer_id is None} == {0, 1, 2}
    assert {r.id for r in marked[0].where("__may_go").collect()} == {0, 1, 2}


def test_graph_groups_sales_by_keys_as_bytes(spark, data_dir, monkeypatch):
    packed = []
    monkeypatch.setattr(graph, "packed_key", lambda key: packed.append(key) or packed_key(key))
    found = graph.relationships(LazyStar(spark, f"{data_dir}/sf0.001").facts)
    assert set(packed) == {"product_key", "customer_key", "store_key", "supplier_key"}
    assert found.where("product_key not rlike '^[0-9a-f]{64}$'").isEmpty()
    assert found.where("(source_label = 'month') != (source_id rlike '^[0-9]{4}-[0-9]{2}$')").isEmpty()


def test_counting_spellings_sorts_no_sales(spark, data_dir, monkeypatch):
    counted, materialize = [], master_keys.materialize
    monkeypatch.setattr(master_keys, "materialize", lambda df: counted.append(df) or materialize(df))
    master_keys.spelling_variant_keys(spark, f"{data_dir}/sf0.001")
    plan = counted[0]._jdf.queryExecution().sparkPlan().toString()
    # The lowest step of the plan that aggregates is the one that reads all sales.
    assert [line for line in plan.splitlines() if "Aggregate" in line][-1].lstrip(" :+-").startswith("HashAggregate")
