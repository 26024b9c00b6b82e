"""Master records, expired customers, month completeness and the sales graph on rows worked out by hand."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.plans import graph, privacy, star
from storeledger.schemas import WIDE_NAMES, WIDE_SCHEMA
from storeledger.sources.publish import TableStore
from storeledger.sources.tables import read_sales_wide


def sales(spark, rows):
    """Wide rows with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in WIDE_NAMES) for r in rows], WIDE_SCHEMA)


def test_expired_customers_keep_their_sales_only(spark):
    old, new = datetime.date(2022, 12, 31), datetime.date(2023, 1, 1)
    cases = [(1, old), (1, None), (2, old), (2, new), (3, None), (None, old), (None, new), (None, None)]
    rows = [
        {"id": i, "sale_customer_id": c, "sale_date": d, "customer_email": " x", "customer_pet_name": "Rex", "store_name": "S "}
        for i, (c, d) in enumerate(cases)
    ]
    once = privacy.without_expired_customers(sales(spark, rows))
    found = {r.id: r for r in once.collect()}
    assert once.columns == WIDE_NAMES and len(found) == len(rows)
    assert {i for i, r in found.items() if r.customer_email is None} == {0, 1, 5}
    for i, r in found.items():
        gone = i in (0, 1, 5)
        assert (r.sale_customer_id, r.customer_pet_name) == ((None, None) if gone else (cases[i][0], "Rex"))
        assert (r.store_name, r.sale_date) == ("S ", cases[i][1])
    assert privacy.without_expired_customers(once).exceptAll(once).isEmpty()


def test_no_current_table_holds_expired_customers(spark, data_dir, scratch):
    store = TableStore(spark, scratch)
    wide = read_sales_wide(spark, f"{data_dir}/odd")
    store.publish(privacy.SALES, {"sales_wide": privacy.Output(wide)})
    before = set(store.current(privacy.SALES)["sales_wide"][0])
    unused = privacy.expire_customers(store)
    ids = {r[0] for r in store.read("star", "dim_customers").select("source_customer_id").distinct().collect()}
    last = wide.groupBy("sale_customer_id").agg(F.max("sale_date").alias("last")).where("sale_customer_id IS NOT NULL").collect()
    assert ids - {None} == {r.sale_customer_id for r in last if r["last"] is None or r["last"] >= privacy.LAST_KEPT_SALE}
    assert all(any(u.endswith(b) for u in unused) for b in before)
    current = {p for n in ("sales", "star", "reports") for paths, _ in store.current(n).values() for p in paths}
    assert not any(u.endswith(c) for u in unused for c in current)
