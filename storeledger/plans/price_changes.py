"""Every change of a product's unit price from one sale to the next.

Sales are compared within each product's day first. What remains for a product is a row
for each day with its first and last price, so a product with very many sales
is never sorted in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize
from storeledger.plans.inputs import LazyStar
from storeledger.schemas import SALE_ORDER

PRICE_CHANGES_SQL = """
priced AS (SELECT product_key, sale_date, CAST(product_price AS DECIMAL(12,2)) AS price,
                  row_number() OVER (ORDER BY {sale_order}) AS sale_key
           FROM keyed),
steps AS (SELECT product_key, sale_date, sale_key, price AS new_price, lag(sale_date) OVER w AS previous_sale_date,
                 lag(price) OVER w AS previous_price
          FROM priced WHERE sale_date IS NOT NULL AND price IS NOT NULL
          WINDOW w AS (PARTITION BY product_key ORDER BY sale_date, sale_key))
SELECT product_key, CAST(row_number() OVER (PARTITION BY product_key ORDER BY sale_date, sale_key) AS BIGINT) AS change_number,
       previous_sale_date, sale_date, previous_price, new_price, CAST(new_price - previous_price AS DECIMAL(13,2)) AS price_step
FROM steps WHERE new_price <> previous_price"""


def price_changes(keyed: DataFrame) -> DataFrame:
    """One row per change, numbered within the product, from cleaned and keyed sales.

    Sales follow each other by date and then in the order of the sales fact.
    Rows without a date or a price are left out.
    """
    price = F.col("product_price").cast("decimal(12,2)")
    rows = keyed.where("sale_date is not null and product_price is not null").select(*SALE_ORDER[:-1], price.alias("price"))
    within_day = Window.partitionBy("product_key", "sale_date").orderBy(*[c for c in SALE_ORDER[:-1] if c != "sale_date"], "price")
    rows = rows.withColumn("previous", F.lag("price").over(within_day))
    starts = F.col("previous").isNull() | (F.col("previous") != F.col("price"))
    # The first sale of each day, and every sale of that day at another price than the one before.
    steps = rows.withColumn("step", F.sum(starts.cast("long")).over(within_day)).where(starts)
    steps = materialize(steps.select("product_key", "sale_date", "step", "previous", "price"))

    days = steps.groupBy("product_key", "sale_date").agg(
        F.min_by("price", "step").alias("first_price"), F.max_by("price", "step").alias("last_price"), F.max("step").alias("steps")
    )
    by_day = Window.partitionBy("product_key").orderBy("sale_date")
    days = days.withColumns(
        {"day_before": F.lag("sale_date").over(by_day), "price_before": F.lag("last_price").over(by_day)}
    )
    opens = F.coalesce(F.col("price_before") != F.col("first_price"), F.lit(False)).cast("long")
    earlier = F.sum(F.col("steps") - 1 + opens).over(by_day) - (F.col("steps") - 1)
    days = days.select("product_key", "sale_date", "day_before", "price_before", earlier.alias("changes_at_opening"))

    first = F.col("step") == 1
    before = F.when(first, F.col("price_before")).otherwise(F.col("previous"))
    return (
        steps.join(days, ["product_key", "sale_date"])
        .where(before != F.col("price"))
        .select(
            "product_key",
            (F.col("changes_at_opening") + F.col("step") - 1).alias("change_number"),
            F.when(first, F.col("day_before")).otherwise(F.col("sale_date")).alias("previous_sale_date"),
            "sale_date",
            before.alias("previous_price"),
            F.col("price").alias("new_price"),
            (F.col("price") - before).cast("decimal(13,2)").alias("price_step"),
        )
    )


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return price_changes(LazyStar(spark, folder).keyed)
