"""Erasing the personal data of customers who stopped buying, while their sales stay."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize
from storeledger.operators.relational import mark_members
from storeledger.plans import refresh
from storeledger.session import scratch_path
from storeledger.sources.publish import Output, TableStore
from storeledger.sources.tables import read_sales_wide

SALES = "sales"
#: Customers without a sale on or after this day have expired.
LAST_KEPT_SALE = datetime.date(2023, 1, 1)
#: What names a customer, or lets one be found.
PERSONAL = (
    "sale_customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_postal_code",
    "customer_pet_name",
)


def without_expired_customers(wide: DataFrame, since: datetime.date = LAST_KEPT_SALE) -> DataFrame:
    """All rows of ``wide``, with the personal data of expired customers set to NULL.

    A customer is all rows with one ``sale_customer_id``; a row without one
    stands for itself. Who has no dated sale at all stays.
    """
    last = wide.where(F.col("sale_customer_id").isNotNull()).groupBy("sale_customer_id").agg(F.max("sale_date").alias("last"))
    gone = materialize(last.where(F.col("last") < F.lit(since)).select("sale_customer_id"))
    alone = F.col("sale_customer_id").isNull() & (F.col("sale_date") < F.lit(since))
    # Wide rows take much room, so only those that may belong to an expired customer are moved for the join.
    marked = mark_members(wide, F.col("sale_customer_id"), gone, "__may_go")
    looked_up = marked.where("__may_go").join(gone.withColumn("__gone", F.lit(True)), "sale_customer_id", "left")
    rows = looked_up.unionByName(marked.where("not __may_go").withColumn("__gone", alone))
    kept = ~F.coalesce("__gone", F.lit(False))
    return rows.select(*[F.when(kept, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in wide.columns])


def expire_customers(store: TableStore, since: datetime.date = LAST_KEPT_SALE) -> list[str]:
    """Replace the published wide table by one without expired customers, and rebuild the star and the reports from it.

    Returns the folders that no current table uses. They may still hold erased
    values, so the operator deletes them once no reader is left on them.
    """
    held = store.commit(SALES)
    wide = store.spark.read.parquet(*held.tables["sales_wide"][0])
    store.publish(SALES, {"sales_wide": Output(without_expired_customers(wide, since))}, held.number)
    refresh.publish_star(store, store.read(SALES, "sales_wide"))
    refresh.publish_reports(store)
    return store.unused_folders()


def expire_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """The published wide table after customers have expired."""
    store = TableStore(spark, scratch_path(spark, "store"))
    store.publish(SALES, {"sales_wide": Output(read_sales_wide(spark, folder))})
    expire_customers(store)
    return store.read(SALES, "sales_wide")
