"""The six sales reports over the star.

Each report aggregates the fact by its grain first and only then joins the
(small, one row per key) dimension, so the join never sees sale rows.
Money stays decimal through sums, subtotals, differences and ranks and is
cast to double when the report is shaped.

Every builder takes the fact and the dimensions it needs, so the same code
serves a star being built lazily from the wide table and a published star.
Builders that rank accept ``top``: when given, only rows ranked up to ``top``
are produced, from a bounded top-k instead of a full ranking.

Subtotals and ranks read the rows of a report several times. Each entity's
totals are therefore materialised first, and sales are read only once for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.keys import key_text, packed_key
from storeledger.functions.measures import mean, pearson
from storeledger.operators.numbering import attach_ranks, dense_rank, materialize, rank_table, top_dense_ranks
from storeledger.operators.relational import attach_scalar, attach_subtotal
from storeledger.schemas import ENTITIES


def rank(
    df: DataFrame, order: Sequence[Column], values: Sequence[str], name: str, top: int | None = None
) -> DataFrame:
    """Dense rank of ``df`` rows, or of those up to rank ``top`` only."""
    if top is None:
        return dense_rank(df, order, values, name)
    return top_dense_ranks(df, order, values, name, top)


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows with a sale date, with integer year and month from the date key."""
    return fact.where(F.col("date_key").isNotNull()).withColumns(
        {
            "year": F.expr("date_key div 10000").cast("int"),
            "month": F.expr("(date_key div 100) % 100").cast("int"),
        }
    )


# ---------------------------------------------------------------- products


def product_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(
        F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
        F.sum("sale_total_price").alias("revenue"),
    )


def product_sales_base(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    products = dim_products.select(
        "product_key", "source_product_id", "name", "category", "pet_category", "brand", "rating", "reviews"
    )
    totals = materialize(product_totals(fact).join(products, "product_key", "left"))
    return attach_subtotal(totals, "revenue", ["category"], "category_revenue")


def product_sales_order() -> list[Column]:
    """Units descending, then revenue descending, NULLs last."""
    return [F.col("quantity").desc_nulls_last(), F.col("revenue").desc_nulls_last()]


def report_product_sales(fact: DataFrame, dim_products: DataFrame, top: int | None = None) -> DataFrame:
    """Units, revenue, rating, reviews, sales rank and category revenue per product."""
    base = product_sales_base(fact, dim_products)
    ranked = rank(base, product_sales_order(), ["quantity", "revenue"], "product_sales_rank", top)
    return ranked.select(
        "product_key",
        "source_product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        "pet_category",
        F.col("brand").alias("product_brand"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
        "product_sales_rank",
        F.col("category_revenue").cast("double").alias("category_total_revenue"),
    )


# --------------------------------------------------------------- customers


def sale_totals(fact: DataFrame, key: str) -> DataFrame:
    """Revenue, orders (fact rows) and mean order value per ``key``."""
    return fact.groupBy(key).agg(
        F.sum("sale_total_price").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        mean("sale_total_price").alias("average"),
    )


def customer_sales_base(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    customers = dim_customers.select("customer_key", "source_customer_id", "first_name", "last_name", "country")
    totals = materialize(sale_totals(fact, "customer_key").join(customers, "customer_key", "left"))
    head_counts = (
        dim_customers.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count_distinct("customer_key").alias("country_customers"))
    )
    with_counts = totals.join(head_counts, "country", "left")
    return with_counts.withColumns(
        {
            "full_name": F.concat_ws(" ", "first_name", "last_name"),
            "country_customers": F.when(F.col("country").isNotNull(), F.col("country_customers")).otherwise(
                F.lit(0).cast("bigint")
            ),
        }
    )


def report_customer_sales(fact: DataFrame, dim_customers: DataFrame, top: int | None = None) -> DataFrame:
    """Spend, order count, average order, rank and country head count per customer."""
    base = customer_sales_base(fact, dim_customers)
    ranked = rank(base, [F.col("revenue").desc_nulls_last()], ["revenue"], "customer_sales_rank", top)
    return ranked.select(
        "customer_key",
        "source_customer_id",
        F.col("full_name").alias("customer_full_name"),
        F.col("country").alias("customer_country"),
        F.col("revenue").cast("double").alias("total_purchase_amount"),
        F.col("orders").alias("orders_count"),
        F.col("average").alias("average_order_value"),
        "customer_sales_rank",
        F.col("country_customers").cast("bigint").alias("country_customer_count"),
    )


# -------------------------------------------------------------------- time


def monthly_totals(fact: DataFrame) -> DataFrame:
    return (
        dated(fact)
        .groupBy("year", "month")
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
            mean("sale_total_price").alias("average"),
        )
    )


def report_time_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue, units, orders, average, previous month with sales, change and yearly total.

    The series has one row per month with sales, so its windows are small
    whatever the fact size.
    """
    months = monthly_totals(fact)
    in_order = Window.orderBy("year", "month")
    previous = F.lag("revenue").over(in_order)
    yearly = F.sum("revenue").over(Window.partitionBy("year"))
    return months.select(
        F.make_date("year", "month", F.lit(1)).alias("period_start"),
        "year",
        "month",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("orders").alias("orders_count"),
        F.col("average").alias("average_order_value"),
        previous.cast("double").alias("previous_month_revenue"),
        (F.col("revenue") - previous).cast("double").alias("revenue_delta"),
        yearly.cast("double").alias("yearly_total_revenue"),
    )


# ------------------------------------------------------------------ stores


def store_sales_base(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    stores = dim_stores.select("store_key", "name", "city", "state", "country")
    totals = materialize(sale_totals(fact, "store_key").join(stores, "store_key", "left"))
    with_city = attach_subtotal(totals, "revenue", ["city", "country"], "city_revenue")
    return attach_subtotal(with_city, "revenue", ["country"], "country_revenue")


def report_store_sales(fact: DataFrame, dim_stores: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, orders, average order, rank, and city and country revenue per store."""
    base = store_sales_base(fact, dim_stores)
    ranked = rank(base, [F.col("revenue").desc_nulls_last()], ["revenue"], "store_sales_rank", top)
    return ranked.select(
        "store_key",
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("country").alias("store_country"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").alias("orders_count"),
        F.col("average").alias("average_order_value"),
        "store_sales_rank",
        F.col("city_revenue").cast("double").alias("city_revenue"),
        F.col("country_revenue").cast("double").alias("country_revenue"),
    )


# --------------------------------------------------------------- suppliers


def supplier_sales_base(fact: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    suppliers = dim_suppliers.select("supplier_key", "name", "city", "country")
    totals = fact.groupBy("supplier_key").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
        mean("product_price").alias("average_price"),
    )
    joined = materialize(totals.join(suppliers, "supplier_key", "left"))
    return attach_subtotal(joined, "revenue", ["country"], "country_revenue")


def report_supplier_sales(fact: DataFrame, dim_suppliers: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, units, average product price, rank and country revenue per supplier."""
    base = supplier_sales_base(fact, dim_suppliers)
    ranked = rank(base, [F.col("revenue").desc_nulls_last()], ["revenue"], "supplier_sales_rank", top)
    return ranked.select(
        "supplier_key",
        F.col("name").alias("supplier_name"),
        F.col("city").alias("supplier_city"),
        F.col("country").alias("supplier_country"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("average_price").alias("average_product_price"),
        "supplier_sales_rank",
        F.col("country_revenue").cast("double").alias("country_revenue"),
    )


# --------------------------------------------------------- product quality


def product_quality_base(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    products = dim_products.select("product_key", "source_product_id", "name", "category", "rating", "reviews")
    return product_totals(fact).join(products, "product_key", "left")


def rating_correlation(base: DataFrame) -> DataFrame:
    """One row: Pearson's coefficient of rating and units over products."""
    return base.agg(pearson("rating", "quantity").alias("rating_sales_correlation"))


def report_product_quality(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Rating and review ranks per product, with the rating/units correlation on every row."""
    base = materialize(product_quality_base(fact, dim_products))
    ranked = attach_ranks(
        base,
        [
            (rank_table(base, [F.col("rating").desc_nulls_last()], ["rating"], "highest_rating_rank"), ["rating"], "highest_rating_rank"),
            (rank_table(base, [F.col("rating").asc_nulls_last()], ["rating"], "lowest_rating_rank"), ["rating"], "lowest_rating_rank"),
            (rank_table(base, [F.col("reviews").desc_nulls_last()], ["reviews"], "reviews_rank"), ["reviews"], "reviews_rank"),
        ],
    )
    with_corr = attach_scalar(ranked, rating_correlation(base))
    return shape_product_quality(with_corr)


def shape_product_quality(df: DataFrame) -> DataFrame:
    return df.select(
        "product_key",
        "source_product_id",
        F.col("name").alias("product_name"),
        F.col("category").alias("product_category"),
        F.col("rating").cast("double").alias("rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("revenue").cast("double").alias("total_revenue"),
        "highest_rating_rank",
        "lowest_rating_rank",
        "reviews_rank",
        "rating_sales_correlation",
    )


def _convert_keys(tables: dict[str, DataFrame], convert: Callable[[str], Column]) -> dict[str, DataFrame]:
    keys = [e.key for e in ENTITIES]
    return {
        name: df.select(*[convert(c).alias(c) if c in keys else c for c in df.columns]) for name, df in tables.items()
    }


def report_tables(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six reports from star tables keyed by published name.

    Entity keys are bytes while sales are grouped and joined, as they make up
    most of what is moved.
    """
    star = _convert_keys(star, packed_key)
    fact = star["fact_sales"]
    built = {
        "report_product_sales": report_product_sales(fact, star["dim_products"]),
        "report_customer_sales": report_customer_sales(fact, star["dim_customers"]),
        "report_time_sales": report_time_sales(fact),
        "report_store_sales": report_store_sales(fact, star["dim_stores"]),
        "report_supplier_sales": report_supplier_sales(fact, star["dim_suppliers"]),
        "report_product_quality": report_product_quality(fact, star["dim_products"]),
    }
    return _convert_keys(built, key_text)
