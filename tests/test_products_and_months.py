"""Products bought together, price changes, master keys and restated months on rows worked out by hand."""

import datetime
import itertools
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.plans import baskets, master_keys, price_changes, restatements, star, star_sql
from storeledger.plans.reports import report_time_sales
from storeledger.schemas import WIDE_NAMES, WIDE_SCHEMA
from storeledger.sources.publish import TableStore
from storeledger.sources.tables import read_sales_wide
from storeledger.testing.compare import compare_with_sql, duckdb_connection


def sales(spark, rows):
    """Wide rows with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in WIDE_NAMES) for r in rows], WIDE_SCHEMA)


def day(n):
    return datetime.date(2024, 1, n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_equal_sql(spark, data_dir, folder):
    con = duckdb_connection(f"{data_dir}/{folder}", ["sales_wide"])
    fact = f"WITH {star_sql.KEYED_SALES_CTES}, {star_sql.FACT_CTE}, "
    ok, message = compare_with_sql(
        baskets.customers_also_bought(spark, f"{data_dir}/{folder}"), con, fact + baskets.ALSO_BOUGHT_SQL
    )
    assert ok, message
    order = price_changes.PRICE_CHANGES_SQL.format(sale_order=star_sql.SALE_ORDER_SQL)
    ok, message = compare_with_sql(price_changes.product_price_changes(spark, f"{data_dir}/{folder}"), con, fact + order)
    assert ok, message


@pytest.mark.parametrize("at_once", [1000, 7])
def test_long_lists_of_one_customer_are_counted_in_parts(spark, at_once):
    bought = [("all", f"p{i:02}") for i in range(40)] + [(f"c{i}", f"p{j:02}") for i in range(30) for j in range(i % 9, 40, 1 + i % 5)]
    fact = spark.createDataFrame(bought + bought[::3], "customer_key string, product_key string")
    buyers, shared = defaultdict(set), Counter()
    for customer, product in bought:
        buyers[product].add(customer)
    for a, b in itertools.permutations(buyers, 2):
        shared[a, b] = len(buyers[a] & buyers[b])
    expected = set()
    for a in buyers:
        best = sorted((b for b in buyers if shared[a, b]), key=lambda b: (-shared[a, b], len(buyers[b]), b))[:4]
        expected |= {(a, b, i, shared[a, b], shared[a, b] / len(buyers[a])) for i, b in enumerate(best, 1)}
    assert {tuple(r) for r in baskets.also_bought(fact, 4, at_once).collect()} == expected


def test_price_that_returns_counts_again(spark):
    prices = [(1, 1, "5"), (1, 2, "5"), (1, 3, "6"), (1, 4, "5"), (2, 1, "5"), (4, 1, None), (5, 1, "7.50"), (5, 2, "7.50"), (6, 9, "5")]
    rows = [{"product_name": "Bowl", "id": i, "sale_date": day(d), "product_price": p and Decimal(p)} for d, i, p in prices]
    rows += [{"product_name": "Bowl", "id": 1, "product_price": Decimal(99)}, *rows[2:4]]
    rows += [{"product_name": "Steady", "id": i, "sale_date": day(i), "product_price": Decimal(3)} for i in (1, 2, 3)]
    found = sorted(tuple(r)[1:] for r in price_changes.price_changes(star.keyed_sales(sales(spark, rows))).collect())
    assert found == [
        (1, day(1), day(1), Decimal(5), Decimal(6), Decimal(1)),
        (2, day(1), day(1), Decimal(6), Decimal(5), Decimal(-1)),
        (3, day(2), day(5), Decimal(5), Decimal("7.50"), Decimal("2.50")),
        (4, day(5), day(6), Decimal("7.50"), Decimal(5), Decimal("-2.50")),
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("Caf\u00e9", "CAFE\u0301"), ("Stra\u00dfe", "STRASSE"), ("a \u2003\u3000 b", "A b"), ("\tx\xa0", "X"),
        ("\u039f\u03b4\u03cc\u03c2", "\u039f\u0394\u038c\u03a3"), ("\ufb01n", "Fin"), ("\t", None), ("\u1f80", "\u1f00\u03b9"),
    ],
)
def test_spellings_that_compare_equal(one, other):
    assert master_keys.comparison_text(one) == master_keys.comparison_text(other)


def test_spellings_that_differ():
    texts = ["Cafe", "Caf\u00e9", "ab", "a b", "\uff21b", "\u0131", "i", None]
    assert len({master_keys.comparison_text(t) for t in texts}) == len(texts)


def test_most_sold_spelling_is_the_master(spark):
    names = ["Caf\u00e9", "CAFE\u0301", "CAFE\u0301", "caf\u00e9 ", "Cafe", None, "\t"]
    keyed = star.keyed_sales(sales(spark, [{"store_name": n, "store_city": "X"} for n in names]))
    key = {r.store_name: r.store_key for r in keyed.select("store_name", "store_key").collect()}
    found = {r.entity_key: r for r in master_keys.master_keys(keyed).where("entity = 'store'").collect()}
    assert {found[key[n]].master_key for n in ("Caf\u00e9", "CAFE\u0301", "caf\u00e9")} == {key["CAFE\u0301"]}
    assert (found[key["caf\u00e9"]].variant_count, found[key["CAFE\u0301"]].sale_rows) == (3, 2)
    assert found[key["Cafe"]].variant_count == 1
    assert found[key["\t"]].master_key == found[key[None]].master_key == min(key["\t"], key[None])


def test_laws_of_master_keys(spark, data_dir):
    keys = master_keys.spelling_variant_keys(spark, f"{data_dir}/odd").collect()
    n = read_sales_wide(spark, f"{data_dir}/odd").count()
    sold = Counter()
    for r in keys:
        sold[r.entity] += r.sale_rows
    assert sold == dict.fromkeys(("seller", "product", "store", "supplier"), n)
    masters = {(r.entity, r.master_key) for r in keys}
    assert masters == {(r.entity, r.entity_key) for r in keys if r.entity_key == r.master_key}
    assert any(r.variant_count > 1 for r in keys)


def test_deliveries_add_up_without_reading_old_sales(spark, scratch):
    store = TableStore(spark, scratch)
    one = {"sale_date": day(3), "sale_total_price": Decimal("1.10")}
    unpaid = {"sale_date": datetime.date(2024, 2, 1)}
    restatements.add_sales(store, sales(spark, [one, unpaid, {"sale_total_price": Decimal(9)}]))
    unread = sales(spark, [one, unpaid]).withColumn("id", F.lit(1))
    found = sorted(tuple(r) for r in restatements.add_sales(store, unread).collect())
    assert found == [(2024, 1, 1, 1, 1.1, 1.1, 2.2), (2024, 2, 1, 1, None, None, None)]
    assert sorted(tuple(r) for r in store.read("totals", "months").collect()) == [(2024, 1, 2, Decimal("2.20")), (2024, 2, 2, None)]
