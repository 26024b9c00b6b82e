"""The sales reports as nodes and relationships, for loading into a graph database.

Products are at one end of every relationship. At the other end is the customer,
month, store or supplier of the sales that both share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.keys import key_text, packed_key
from storeledger.plans import refresh
from storeledger.plans.reports import report_tables
from storeledger.session import scratch_path
from storeledger.sources.publish import Output, TableStore
from storeledger.sources.tables import read_sales_wide

GRAPH = "graph"
#: Labels of the nodes that are related to products, each with its report.
SOURCES = {
    "customer": "report_customer_sales",
    "month": "report_time_sales",
    "store": "report_store_sales",
    "supplier": "report_supplier_sales",
}


def _month_of(date_key: str) -> Column:
    """yyyy-mm of a date key such as 20240131; NULL without one."""
    digits = F.lpad(F.col(date_key).cast("string"), 8, "0")
    return F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2))


def nodes(built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each label its nodes: ``id`` and the columns of the report, for products those of both reports."""
    shaped = {name: refresh.conform_report(name, df) for name, df in built.items()}
    sales, quality = shaped["report_product_sales"], shaped["report_product_quality"]
    more = [c for c in quality.columns if c not in sales.columns]
    products = sales.join(quality.select("product_key", *more), "product_key", "full")
    found = {"product": products.select(F.col("product_key").alias("id"), "*")}
    for label, report in SOURCES.items():
        name = F.date_format("period_start", "yyyy-MM") if label == "month" else F.col(f"{label}_key")
        found[label] = shaped[report].select(name.alias("id"), "*")
    return found


def relationships(fact: DataFrame) -> DataFrame:
    """Each customer, month, store and supplier with each product of its sales; undated sales have no month.

    Ids are bytes while sales are grouped, as they make up most of what is moved.
    """
    ids = {label: F.encode(_month_of("date_key"), "utf-8") if label == "month" else packed_key(f"{label}_key") for label in SOURCES}
    ends = F.array(*[F.struct(F.lit(label).alias("label"), name.alias("id")) for label, name in ids.items()])
    each = fact.select(packed_key("product_key").alias("product_key"), "sale_total_price", F.explode(ends).alias("end"))
    found = (
        each.where(F.col("end.id").isNotNull())
        .groupBy(F.col("end.label").alias("source_label"), F.col("end.id").alias("source_id"), "product_key")
        .agg(F.count("*").alias("orders_count"), F.sum("sale_total_price").cast("double").alias("total_revenue"))
    )
    source_id = F.when(F.col("source_label") == "month", F.decode("source_id", "utf-8")).otherwise(key_text("source_id"))
    return found.withColumns({"source_id": source_id, "product_key": key_text("product_key")})


def publish_graph(store: TableStore, star: dict[str, DataFrame]) -> DataFrame:
    """Write all nodes and relationships in place of earlier ones; they become visible together. Returns their numbers."""
    outputs = {f"{label}_nodes": Output(df) for label, df in nodes(report_tables(star)).items()}
    return store.publish(GRAPH, outputs | {"relationships": Output(relationships(star["fact_sales"]))})


def read_nodes(store: TableStore) -> DataFrame:
    """(label, id) of all published nodes."""
    each = [store.read(GRAPH, f"{k}_nodes").select(F.lit(k).alias("label"), "id") for k in ("product", *SOURCES)]
    return reduce(DataFrame.unionByName, each)


def export_sales_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The relationships of the exported graph."""
    store = TableStore(spark, scratch_path(spark, "store"))
    refresh.publish_star(store, read_sales_wide(spark, folder))
    publish_graph(store, refresh.read_star(store))
    return store.read(GRAPH, "relationships")
