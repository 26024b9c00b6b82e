"""Streams over deliveries that wait together. The deliveries are made up for the test."""

import datetime

from storeledger.schemas import WIDE_NAMES
from storeledger.streaming import pipelines
from storeledger.streaming.epochs import EpochSink


def deliver(spark, folder, number, days):
    """A delivery with a sale of 5.00 on each of the ``days`` of March 2024."""
    sales = [{"sale_date": f"2024-03-{day:02}", "sale_total_price": "5.00", "store_name": "S"} for day in days]
    lines = [",".join(WIDE_NAMES), *[",".join(sale.get(c, "") for c in WIDE_NAMES) for sale in sales]]
    row = (f"{number}.csv", datetime.datetime(2024, 4, number), "\n".join(lines) + "\n")
    frame = spark.createDataFrame([row], "path string, arrived_at timestamp, content string")
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_waiting_deliveries_are_judged_one_after_another_in_one_batch(spark, scratch):
    # Written in another order than that of arrival.
    for number, days in ((2, [12, 13, 28]), (1, [1, 20]), (3, [20, 21, 30])):
        deliver(spark, f"{scratch}/in", number, days)
    daily, late = pipelines.daily_store_revenue_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/done")
    found = {r.sale_date.day: (r.orders_count, r.total_revenue) for r in daily.collect()}
    assert found == {1: (1, 5.0), 13: (1, 5.0), 20: (1, 5.0), 21: (1, 5.0), 28: (1, 5.0), 30: (1, 5.0)}
    assert [r.dropped_late for r in late.collect()] == [2]
    # What comes later is judged by the days of all earlier batches.
    deliver(spark, f"{scratch}/in", 4, [22, 23])
    daily, late = pipelines.daily_store_revenue_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/done")
    assert {r.sale_date.day for r in daily.collect()} == {1, 13, 20, 21, 23, 28, 30}
    assert sorted(r.dropped_late for r in late.collect()) == [1, 2]


def test_waiting_deliveries_land_in_one_batch(spark, scratch):
    for number in (1, 2, 3):
        deliver(spark, f"{scratch}/in", number, [number])
    good, bad = pipelines.landing_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/done")
    found = sorted((r.source_path, r.record_number, r.sale_date.day) for r in good.collect())
    assert found == [("1.csv", 1, 1), ("2.csv", 1, 2), ("3.csv", 1, 3)]
    assert bad.count() == 0
    assert EpochSink(spark, f"{scratch}/out").committed().count() == 1
