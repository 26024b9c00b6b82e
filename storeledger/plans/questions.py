"""Business questions answered from the star, each a function of (spark, folder).

``folder`` holds the landed ``sales_wide`` table; the star is assembled
lazily from it (see :class:`storeledger.plans.inputs.LazyStar`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans import reports, star
from storeledger.plans.inputs import LazyStar
from storeledger.sources.tables import read_sales_wide

# ------------------------------------------------------------ star tables


def clean_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column trimmed of spaces, blanks as NULL; all rows kept."""
    from storeledger.functions.text import clean_text

    return clean_text(read_sales_wide(spark, folder))


def star_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_sales(LazyStar(spark, folder).keyed)


def star_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_customers


def star_dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_sellers


def star_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_products


def star_dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_stores


def star_dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_suppliers


def star_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return LazyStar(spark, folder).dim_dates


# ---------------------------------------------------------------- reports


def report_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_product_sales(s.facts, s.dim_products)


def report_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_customer_sales(s.facts, s.customer_identities)


def report_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_time_sales(LazyStar(spark, folder).facts)


def report_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_store_sales(s.facts, s.dim_stores)


def report_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_supplier_sales(s.facts, s.dim_suppliers)


def report_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_product_quality(s.facts, s.dim_products)


# -------------------------------------------------------------- questions


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Products ranked up to ``k`` by units, then revenue (dense ranks keep ties)."""
    s = LazyStar(spark, folder)
    return reports.report_product_sales(s.facts, s.dim_products, top=k)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category, NULL being its own group with its true total."""
    s = LazyStar(spark, folder)
    per_product = reports.product_totals(s.facts).join(
        s.product_identities.select("product_key", "category"), "product_key", "left"
    )
    return per_product.groupBy(F.col("category").alias("product_category")).agg(
        F.sum("revenue").cast("double").alias("total_revenue")
    )


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and review count of every product sold, from its surviving dimension row."""
    s = LazyStar(spark, folder)
    base = reports.product_quality_base(s.facts, s.dim_products)
    return base.select(
        "product_key",
        F.col("name").alias("product_name"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("bigint").alias("reviews_count"),
    )


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_customer_sales(s.facts, s.customer_identities, top=k)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys per customer country; NULL is its own group."""
    dim = LazyStar(spark, folder).customer_identities
    return dim.groupBy(F.col("country").alias("customer_country")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )


def customer_average_order(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    base = reports.customer_sales_base(s.facts, s.customer_identities)
    return base.select(
        "customer_key",
        F.col("full_name").alias("customer_full_name"),
        F.col("average").alias("average_order_value"),
    )


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    t = reports.report_time_sales(LazyStar(spark, folder).facts)
    return t.select("year", "month", "period_start", "total_revenue", "yearly_total_revenue")


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = reports.report_time_sales(LazyStar(spark, folder).facts)
    return t.select("year", "month", "total_revenue", "previous_month_revenue", "revenue_delta")


def monthly_average_order(spark: SparkSession, folder: str) -> DataFrame:
    t = reports.report_time_sales(LazyStar(spark, folder).facts)
    return t.select("year", "month", "average_order_value")


def top_stores(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_store_sales(s.facts, s.dim_stores, top=k)


def sales_by_city_country(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue per (country, city), per country and in total (a rollup)."""
    s = LazyStar(spark, folder)
    per_store = reports.sale_totals(s.facts, "store_key").join(
        s.dim_stores.select("store_key", "city", "country"), "store_key", "left"
    )
    return per_store.rollup(
        F.col("country").alias("store_country"), F.col("city").alias("store_city")
    ).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("orders_count"),
    )


def store_average_order(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    totals = reports.sale_totals(s.facts, "store_key").join(
        s.dim_stores.select("store_key", "name"), "store_key", "left"
    )
    return totals.select("store_key", F.col("name").alias("store_name"), F.col("average").alias("average_order_value"))


def top_suppliers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.report_supplier_sales(s.facts, s.dim_suppliers, top=k)


def supplier_average_price(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    base = reports.supplier_sales_base(s.facts, s.dim_suppliers)
    return base.select(
        "supplier_key", F.col("name").alias("supplier_name"), F.col("average_price").alias("average_product_price")
    )


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    per_supplier = reports.sale_totals(s.facts, "supplier_key").join(
        s.dim_suppliers.select("supplier_key", "country"), "supplier_key", "left"
    )
    return per_supplier.groupBy(F.col("country").alias("supplier_country")).agg(
        F.sum("revenue").cast("double").alias("total_revenue")
    )


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Products sharing the highest or the lowest rating."""
    quality = report_product_quality(spark, folder)
    return quality.where(
        F.col("rating").isNotNull() & ((F.col("highest_rating_rank") == 1) | (F.col("lowest_rating_rank") == 1))
    )


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return reports.rating_correlation(reports.product_quality_base(s.facts, s.dim_products))


def most_reviewed_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return report_product_quality(spark, folder).where(F.col("reviews_rank") <= k)
