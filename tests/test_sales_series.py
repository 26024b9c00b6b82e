"""Monthly series with known answers: the stream over both table layouts, and the forecast."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from storeledger.functions.dates import date_key
from storeledger.plans.sales_analytics import monthly_revenue_forecast_from
from storeledger.schemas import WIDE_COLUMNS
from storeledger.streaming.pipelines import stream_monthly_revenue


def _sales(spark, days):
    """Made-up wide rows, one sale of 2 units for 10.00 on each day."""
    values = {"sale_date": F.col("day"), "sale_quantity": F.lit(2), "sale_total_price": F.lit(10)}
    days = spark.createDataFrame([(d,) for d in days], "day date")
    return days.select(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in WIDE_COLUMNS])


@pytest.mark.parametrize("single_file", [True, False])
def test_monthly_stream_reads_a_file_and_a_folder_of_part_files(spark, scratch, single_file):
    sales = _sales(spark, [datetime.date(2024, m, d) for m in (1, 2) for d in range(1, 10)])
    table = f"{scratch}/sales_wide.parquet"
    if single_file:
        sales.coalesce(1).write.parquet(f"{scratch}/parts")
        part = next(n for n in os.listdir(f"{scratch}/parts") if n.endswith(".parquet"))
        os.link(f"{scratch}/parts/{part}", table)
    else:
        sales.repartition(3).write.parquet(table)
    rows = sorted(tuple(r) for r in stream_monthly_revenue(spark, scratch).collect())
    assert rows == [(2024, 1, 90.0, 18, 9), (2024, 2, 90.0, 18, 9)]


def test_forecast_follows_the_trend_despite_misdated_sales(spark):
    # Month number i has 20 + i sales of 10.00 each, and one sale carries a placeholder date.
    rows = [(2022 + i // 12, i % 12 + 1, 20 + i) for i in range(24)]
    days = [datetime.date(y, m, 1) for y, m, n in rows for _ in range(n)]
    sales = _sales(spark, [*days, datetime.date(1970, 1, 1)])
    fact = sales.withColumn("date_key", date_key(F.col("sale_date")))
    ahead = monthly_revenue_forecast_from(fact).orderBy("period_start").collect()
    assert [r.forecast_revenue for r in ahead] == pytest.approx([10 * (44 + i) for i in range(6)])
    assert (ahead[0].year, ahead[0].month, len(ahead)) == (2024, 1, 6)
