"""Approximate analytics with mergeable sketches, for dashboards over very large facts.

Sketches are built per partition and merged, so memory per task is bounded
by the sketch size, not by the number of sales or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.plans.inputs import LazyStar

# HLL sketch size as log2 of its buckets: relative standard error about 1.04 / 2**(14/2), under 1%.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country_from(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Estimated distinct customers per store country.

    One HLL sketch per store is built over its sale rows, joined with the
    store dimension (one row per store) and unioned per country, so the fact
    itself is never joined.
    """
    per_store = fact.groupBy("store_key").agg(F.hll_sketch_agg("customer_key", HLL_LG_K).alias("sketch"))
    stores = dim_stores.select("store_key", F.col("country").alias("store_country"))
    joined = per_store.join(stores, "store_key", "left")
    return joined.groupBy("store_country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_customers")
    )


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return approx_distinct_customers_by_country_from(s.facts, s.dim_stores)


def approx_sale_value_quantiles_by_store_from(fact: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of each store's sale amounts, with the exact count."""
    amounts = fact.where(F.col("sale_total_price").isNotNull())
    q = F.percentile_approx(F.col("sale_total_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return amounts.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("sale_rows"), q.alias("q")
    ).select("store_key", "sale_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_sale_value_quantiles_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx_sale_value_quantiles_by_store_from(LazyStar(spark, folder).facts)


# Heavy hitters hold at least this share of sale rows.
HEAVY_SHARE = 0.01
# Candidates come from a frequent-items summary at this support, below HEAVY_SHARE.
CANDIDATE_SUPPORT = 0.009


def approx_top_products_from(fact: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products with at least ``share`` of all sale rows.

    A frequent-items summary (Karp, Schenker and Papadimitriou; at most
    1/support counters per partition, merged) yields a candidate superset
    of every product above the support. Only those candidates, at most
    1/support of them, are counted over the fact, so the reported counts
    are exact and the candidate table is broadcast with a proven bound.
    """
    keys = fact.select("product_key")
    support = min(CANDIDATE_SUPPORT, share)
    summary = keys.stat.freqItems(["product_key"], support)
    candidates = summary.select(F.explode("product_key_freqItems").alias("product_key"))
    n = keys.count()
    counted = keys.join(F.broadcast(candidates), "product_key").groupBy("product_key").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.where(F.col("rows") >= F.lit(share * n)).select(
        "product_key",
        F.col("rows").cast("double").alias("approx_rows"),
        (F.col("rows") / F.lit(n)).cast("double").alias("share"),
    )


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products_from(LazyStar(spark, folder).facts)
