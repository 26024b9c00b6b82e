"""Seven made-up sale rows whose star and reports were worked out by hand.

They cover padding, blanks, repeated ids with drifting attributes, NULL
groups, an undated sale and a NULL amount.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger.plans import reports, star
from storeledger.schemas import WIDE_NAMES, WIDE_SCHEMA

D = Decimal
COLUMNS = [
    "id", "sale_date", "sale_customer_id", "customer_first_name", "customer_last_name", "customer_country",
    "sale_product_id", "product_category", "product_price", "product_rating", "product_reviews", "store_name",
    "store_city", "store_country", "supplier_name", "supplier_country", "sale_quantity", "sale_total_price",
]
ROWS = [
    (1, datetime.date(2020, 12, 31), 1, " Ann ", "Lee", "US", 1, "Food", D("10.00"), D("4.00"), 10, "S1", "Rome", "IT", "V1", "DE", 2, D("20.00")),
    (1, datetime.date(2021, 1, 15), 1, "Ann", "Lee", "US", 1, "Food", D("20.00"), D("2.00"), 99, "S1", "Rome", "IT", "V1", "DE", 1, D("30.00")),
    (2, datetime.date(2021, 3, 1), 2, "Bob", "", "US", 2, "Food", D("5.00"), D("4.00"), 10, "S2", None, "IT", "V2", "DE", 3, D("50.00")),
    (3, datetime.date(2021, 3, 2), 3, None, None, None, 3, None, D("8.00"), None, None, "S3", "Rome", "US", "V3", None, 5, D("40.00")),
    (4, None, 3, None, None, None, 4, "Toy", D("6.00"), D("1.00"), 7, "S3", "Rome", "US", "V3", None, 1, D("10.00")),
    (5, datetime.date(2021, 3, 2), 4, "Cy", "Fox", "FR", 4, "Toy", D("6.00"), D("1.00"), 7, "S1", "Rome", "IT", "V1", "DE", 1, None),
    (6, datetime.date(2021, 3, 2), 4, "Cy", "Fox", "FR", 4, "Toy", D("6.00"), D("1.00"), 7, "S1", "Rome", "IT", "V1", "DE", 1, D("6.00")),
]


@pytest.fixture(scope="module")
def edge_star(spark):
    full = [tuple(dict(zip(COLUMNS, r)).get(c) for c in WIDE_NAMES) for r in ROWS]
    wide = spark.createDataFrame(full, WIDE_SCHEMA)
    return star.star_tables(wide)


def test_star_sizes(edge_star):
    sizes = {name: df.count() for name, df in edge_star.items()}
    assert sizes == {
        "dim_customers": 4, "dim_sellers": 1, "dim_products": 4, "dim_stores": 3, "dim_suppliers": 3,
        "dim_dates": 4, "fact_sales": 7,
    }


def test_sale_keys_follow_row_order(edge_star):
    rows = edge_star["fact_sales"].orderBy("sale_key").select("sale_key", "source_row_id", "sale_total_price").collect()
    assert [r.sale_key for r in rows] == list(range(1, 8))
    assert [r.source_row_id for r in rows] == [1, 1, 2, 3, 4, 5, 6]
    assert rows[0].sale_total_price == D("20.00")


def test_product_reports(edge_star):
    fact, products = edge_star["fact_sales"], edge_star["dim_products"]
    sales = {r.source_product_id: r for r in reports.report_product_sales(fact, products).collect()}
    quality = {r.source_product_id: r for r in reports.report_product_quality(fact, products).collect()}
    expected = {
        1: (3, 50.0, 4.0, 10, 2, 100.0, 1, 2, 1),
        2: (3, 50.0, 4.0, 10, 2, 100.0, 1, 2, 1),
        3: (5, 40.0, None, None, 1, 0.0, 3, 3, 3),
        4: (3, 16.0, 1.0, 7, 3, 16.0, 2, 1, 2),
    }
    for pid, (qty, rev, rating, reviews, rank, cat, high, low, rev_rank) in expected.items():
        s, q = sales[pid], quality[pid]
        assert (s.total_quantity_sold, s.total_revenue, s.avg_rating, s.reviews_count) == (qty, rev, rating, reviews)
        assert (s.product_sales_rank, s.category_total_revenue) == (rank, cat)
        assert (q.highest_rating_rank, q.lowest_rating_rank, q.reviews_rank) == (high, low, rev_rank)
        assert q.rating_sales_correlation is None


def test_customer_report(edge_star):
    out = {
        r.source_customer_id: r
        for r in reports.report_customer_sales(edge_star["fact_sales"], edge_star["dim_customers"]).collect()
    }
    expected = {
        1: ("Ann Lee", 50.0, 2, 25.0, 1, 2),
        2: ("Bob", 50.0, 1, 50.0, 1, 2),
        3: ("", 50.0, 2, 25.0, 1, 0),
        4: ("Cy Fox", 6.0, 2, 6.0, 2, 1),
    }
    for cid, row in expected.items():
        r = out[cid]
        got = (r.customer_full_name, r.total_purchase_amount, r.orders_count, r.average_order_value,
               r.customer_sales_rank, r.country_customer_count)
        assert got == row


def test_time_report(edge_star):
    rows = reports.report_time_sales(edge_star["fact_sales"]).orderBy("year", "month").collect()
    got = [
        (r.period_start, r.total_revenue, r.total_quantity_sold, r.orders_count, r.average_order_value,
         r.previous_month_revenue, r.revenue_delta, r.yearly_total_revenue)
        for r in rows
    ]
    assert got == [
        (datetime.date(2020, 12, 1), 20.0, 2, 1, 20.0, None, None, 20.0),
        (datetime.date(2021, 1, 1), 30.0, 1, 1, 30.0, 20.0, 10.0, 126.0),
        (datetime.date(2021, 3, 1), 96.0, 10, 4, 32.0, 30.0, 66.0, 126.0),
    ]


def test_store_report(edge_star):
    out = {r.store_name: r for r in reports.report_store_sales(edge_star["fact_sales"], edge_star["dim_stores"]).collect()}
    assert (out["S1"].total_revenue, out["S1"].orders_count, out["S1"].store_sales_rank) == (56.0, 4, 1)
    assert abs(out["S1"].average_order_value - 56 / 3) < 1e-12
    assert (out["S1"].city_revenue, out["S1"].country_revenue) == (56.0, 106.0)
    assert (out["S2"].total_revenue, out["S2"].store_sales_rank, out["S2"].city_revenue, out["S2"].country_revenue) == (50.0, 2, 0.0, 106.0)
    assert (out["S3"].average_order_value, out["S3"].city_revenue, out["S3"].country_revenue) == (25.0, 50.0, 50.0)


def test_supplier_report(edge_star):
    out = {
        r.supplier_name: r
        for r in reports.report_supplier_sales(edge_star["fact_sales"], edge_star["dim_suppliers"]).collect()
    }
    got = {
        k: (r.total_revenue, r.total_quantity_sold, r.average_product_price, r.supplier_sales_rank, r.country_revenue)
        for k, r in out.items()
    }
    assert got == {
        "V1": (56.0, 5, 10.5, 1, 106.0),
        "V2": (50.0, 3, 5.0, 2, 106.0),
        "V3": (50.0, 6, 7.0, 2, 0.0),
    }


def test_product_survivor_is_first_sale(edge_star):
    row = edge_star["dim_products"].where(F.col("source_product_id") == 1).collect()[0]
    assert (row.price, row.rating, row.reviews) == (D("10.00"), D("4.00"), 10)
