"""How a delivery changes the revenue of months, some of them already reported.

The totals of each month are published and grow by each delivery, so sales
that are already counted aren't read again.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import scratch_path
from storeledger.sources import csv_files
from storeledger.sources.publish import ConflictError, Output, TableStore
from storeledger.sources.tables import read_sale_files, read_sales_wide

TOTALS = "totals"
_MONTH = ["year", "month"]


def month_totals(wide: DataFrame) -> DataFrame:
    """Number of sales and exact revenue of each month with a dated sale; NULL amounts are skipped."""
    dated = wide.where(F.col("sale_date").isNotNull())
    return dated.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("sale_total_price").cast("decimal(38,2)").alias("revenue")
    )


def merged_totals(before: DataFrame, added: DataFrame) -> DataFrame:
    """Totals of both; a month whose amounts are all NULL has none."""
    both = before.unionByName(added).groupBy(*_MONTH)
    return both.agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def restated_months(before: DataFrame, added: DataFrame) -> DataFrame:
    """Each month of ``added`` with its totals before it, of it alone and after it."""
    old = before.select(*_MONTH, F.col("orders").alias("old_orders"), F.col("revenue").alias("old_revenue"))
    after = F.coalesce(F.col("old_revenue") + F.col("revenue"), "old_revenue", "revenue")
    return added.join(old, _MONTH, "left").select(
        *_MONTH,
        F.coalesce("old_orders", F.lit(0)).alias("orders_before"),
        F.col("orders").alias("orders_added"),
        F.col("old_revenue").cast("double").alias("revenue_before"),
        F.col("revenue").cast("double").alias("revenue_added"),
        after.cast("double").alias("revenue_after"),
    )


def add_sales(store: TableStore, new: DataFrame) -> DataFrame:
    """Add sales to the published month totals and publish how they changed; returns the changed months.

    If other sales are added meanwhile, the totals are merged anew, without reading ``new`` again.
    """
    staged = store.staging_folder(TOTALS, "added")
    month_totals(new).write.mode("errorifexists").parquet(staged)
    added = store.spark.read.parquet(staged)
    while True:
        latest = store.commit(TOTALS)
        held = latest.tables.get("months")
        before = store.spark.read.parquet(*held[0]) if held else added.limit(0)
        outputs = {"months": Output(merged_totals(before, added)), "restated": Output(restated_months(before, added))}
        with contextlib.suppress(ConflictError):
            commit = store.publish_set(TOTALS, outputs, latest.number)
            return store.spark.read.parquet(*commit.tables["restated"][0])


def month_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """The months that the delivered files change, against the sales in the wide table."""
    store = TableStore(spark, scratch_path(spark, "store"))
    add_sales(store, read_sales_wide(spark, folder))
    good, _ = csv_files.land_files(read_sale_files(spark, folder))
    return add_sales(store, good)
