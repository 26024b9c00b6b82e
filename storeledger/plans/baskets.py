"""Which products the same customers buy.

A customer who bought n products makes n * (n - 1) / 2 pairs. Such a list is cut
into parts of a fixed number of products, and each part meets the whole list in
a task of its own, so a customer who bought very much doesn't end up in one task.
Pairs are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.keys import key_text
from storeledger.operators.numbering import materialize, number_rows
from storeledger.plans.inputs import LazyStar
from storeledger.plans.star import pack_keys

#: Products of one customer that meet all others of the same customer in one place.
PRODUCTS_AT_ONCE = 1000

ALSO_BOUGHT_SQL = """
bought AS (SELECT DISTINCT customer_key, product_key FROM fact),
buyers AS (SELECT product_key, COUNT(*) AS customers FROM bought GROUP BY product_key),
pairs AS (SELECT a.product_key, b.product_key AS other_product_key, COUNT(*) AS shared_customers
          FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.product_key <> b.product_key GROUP BY 1, 2),
ranked AS (SELECT p.*, row_number() OVER (PARTITION BY p.product_key
                    ORDER BY shared_customers DESC, o.customers, p.other_product_key) AS position
           FROM pairs p JOIN buyers o ON o.product_key = p.other_product_key)
SELECT r.product_key, other_product_key, CAST(position AS INTEGER) AS position,
       CAST(shared_customers AS BIGINT) AS shared_customers, shared_customers / CAST(customers AS DOUBLE) AS customer_share
FROM ranked r JOIN buyers b ON b.product_key = r.product_key WHERE position <= 10"""


def also_bought(fact: DataFrame, top: int = 10, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each product the ``top`` others that most of its customers also bought.

    Ties go to the product with fewer customers, then to the smaller key.
    """
    bought = materialize(fact.select("customer_key", "product_key").distinct())
    products = bought.groupBy("product_key").agg(F.count("*").alias("customers"))
    # Numbered in the order that decides ties, so that pairs need neither keys nor totals until they are ranked.
    products = number_rows(products, [F.col("customers"), F.col("product_key")], "number")
    lists = bought.groupBy("customer_key").agg(F.ceil(F.count("*") / at_once).alias("parts"))
    numbered = materialize(
        bought.join(products.select("product_key", "number"), "product_key").join(lists, "customer_key").drop("product_key")
    )
    part = F.pmod(F.xxhash64("number"), F.col("parts")).alias("part")
    one = numbered.select("customer_key", part, F.col("number").alias("a"))
    all_ = numbered.select("customer_key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("number").alias("b"))
    shared = one.join(all_, ["customer_key", "part"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_customers"))
    both = shared.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))), "shared_customers")
    order = Window.partitionBy("a").orderBy(F.desc("shared_customers"), "b")
    best = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    own = products.withColumnRenamed("number", "a")
    other = products.select(F.col("number").alias("b"), F.col("product_key").alias("other_product_key"))
    return best.join(own, "a").join(other, "b").select(
        "product_key",
        "other_product_key",
        "position",
        "shared_customers",
        (F.col("shared_customers") / F.col("customers")).alias("customer_share"),
    )


def customers_also_bought(spark: SparkSession, folder: str) -> DataFrame:
    # Keys as bytes take half the room and sort the same.
    best = also_bought(pack_keys(LazyStar(spark, folder).facts))
    return best.withColumns({c: key_text(c) for c in ("product_key", "other_product_key")})
