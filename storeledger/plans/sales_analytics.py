"""Sales analytics over the star: sellers, categories, calendar views, cubes and trends.

Each function takes (spark, folder) with ``folder`` holding the landed wide
table; the ``*_from`` variants take star tables so that they also run over a
published star. Sale rows are aggregated by the finest grain needed before
any dimension join, so joins see per-key totals rather than sale rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.keys import packed_key
from storeledger.functions.measures import mean, varies
from storeledger.operators.numbering import materialize, running_sum
from storeledger.operators.relational import attach_scalar, scalars
from storeledger.plans.inputs import LazyStar
from storeledger.plans.reports import dated, monthly_totals, rank, sale_totals
from storeledger.plans.star import pack_keys

# Product categories that get their own column in the category pivot, in column order.
PIVOT_CATEGORIES = ["Food", "Treats", "Toys", "Beds", "Grooming", "Health", "Accessories", "Habitats", "Litter"]


def fact_date(fact: DataFrame) -> F.Column:
    """The sale day rebuilt from the integer date key."""
    return F.make_date(
        F.expr("date_key div 10000"), F.expr("(date_key div 100) % 100"), F.expr("date_key % 100")
    )


# ---------------------------------------------------------------- sellers


def seller_sales_report_from(fact: DataFrame, dim_sellers: DataFrame, top: int | None = None) -> DataFrame:
    """Revenue, orders, average order and dense rank per sales clerk."""
    sellers = dim_sellers.select("seller_key", "first_name", "last_name", "country")
    totals = sale_totals(fact, "seller_key").join(sellers, "seller_key", "left")
    ranked = rank(totals, [F.col("revenue").desc_nulls_last()], ["revenue"], "seller_sales_rank", top)
    return ranked.select(
        "seller_key",
        F.concat_ws(" ", "first_name", "last_name").alias("seller_full_name"),
        F.col("country").alias("seller_country"),
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").alias("orders_count"),
        F.col("average").alias("average_order_value"),
        "seller_sales_rank",
    )


def seller_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return seller_sales_report_from(s.facts, s.dim_sellers)


# ------------------------------------------------------------- categories


def pet_category_sales_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, units, orders and distinct buyers per (pet category, product category)."""
    per_buyer = fact.groupBy("product_key", "customer_key").agg(
        F.sum("sale_total_price").alias("revenue"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("orders"),
    )
    products = dim_products.select("product_key", "pet_category", F.col("category").alias("product_category"))
    joined = per_buyer.join(products, "product_key", "left")
    return joined.groupBy("pet_category", "product_category").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum("orders").cast("bigint").alias("orders_count"),
        F.count_distinct("customer_key").alias("customers"),
    )


def pet_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    # Keys are only compared here, and take half the room as bytes.
    products = s.product_identities.withColumn("product_key", packed_key("product_key"))
    return pet_category_sales_from(pack_keys(s.facts), products)


def category_month_pivot_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Monthly revenue with one column per listed category and the rest in ``other_revenue``."""
    per_product = dated(fact).groupBy("year", "month", "product_key").agg(F.sum("sale_total_price").alias("revenue"))
    products = dim_products.select("product_key", "category")
    joined = per_product.join(products, "product_key", "left")
    bucket = F.when(F.col("category").isin(PIVOT_CATEGORIES), F.col("category")).otherwise(F.lit("__other"))
    pivoted = (
        joined.withColumn("bucket", bucket)
        .groupBy("year", "month")
        .pivot("bucket", PIVOT_CATEGORIES + ["__other"])
        .agg(F.sum("revenue"))
    )
    return pivoted.select(
        "year",
        "month",
        *[F.col(c).cast("double").alias(c.lower()) for c in PIVOT_CATEGORIES],
        F.col("__other").cast("double").alias("other_revenue"),
    )


def category_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return category_month_pivot_from(s.facts, s.product_identities)


def revenue_cube_from(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue and orders for all eight groupings of store country, product category and year."""
    year = F.when(F.col("date_key").isNotNull(), F.expr("date_key div 10000")).cast("int")
    detail = fact.groupBy("store_key", "product_key", year.alias("year")).agg(
        F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    stores = dim_stores.select("store_key", F.col("country").alias("store_country"))
    products = dim_products.select("product_key", F.col("category").alias("product_category"))
    joined = detail.join(stores, "store_key", "left").join(products, "product_key", "left")
    return joined.cube("store_country", "product_category", "year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("orders_count"),
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    stores = s.dim_stores.withColumn("store_key", packed_key("store_key"))
    products = s.product_identities.withColumn("product_key", packed_key("product_key"))
    return revenue_cube_from(pack_keys(s.facts), stores, products)


# --------------------------------------------------------------- calendar


def weekday_sales_from(fact: DataFrame) -> DataFrame:
    """Revenue, orders and average order per day of the week (dated sales)."""
    days = dated(fact).withColumn("day", fact_date(fact))
    return days.groupBy(
        F.date_format("day", "E").alias("weekday"), (F.weekday("day") + 1).cast("int").alias("weekday_number")
    ).agg(
        F.sum("sale_total_price").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        mean("sale_total_price").alias("average_order_value"),
    )


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_sales_from(LazyStar(spark, folder).facts)


def quarterly_sales_from(fact: DataFrame) -> DataFrame:
    """Revenue, units and orders per quarter, with the quarter's share of its year."""
    quarters = (
        dated(fact)
        .withColumn("quarter", (F.floor((F.col("month") - 1) / 3) + 1).cast("int"))
        .groupBy("year", "quarter")
        .agg(
            F.sum("sale_total_price").alias("revenue"),
            F.sum(F.col("sale_quantity").cast("bigint")).alias("quantity"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    # At most four rows per year: the window is small whatever the fact size.
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("revenue").cast("double") / year_total.cast("double"))
    return quarters.select(
        "year",
        "quarter",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("quantity").alias("total_quantity_sold"),
        F.col("orders").alias("orders_count"),
        share.alias("year_share"),
    )


def quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quarterly_sales_from(LazyStar(spark, folder).facts)


def year_over_year_growth_from(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    months = monthly_totals(fact).select("year", "month", "revenue")
    earlier = months.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("previous"))
    joined = months.join(earlier, ["year", "month"], "left")
    growth = F.when(
        F.col("previous") != 0, (F.col("revenue") - F.col("previous")).cast("double") / F.col("previous").cast("double")
    )
    return joined.select(
        "year",
        "month",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("previous").cast("double").alias("previous_year_revenue"),
        growth.alias("growth"),
    )


def year_over_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    return year_over_year_growth_from(LazyStar(spark, folder).facts)


def cumulative_revenue_from(fact: DataFrame) -> DataFrame:
    """Running revenue within each year, month by month (the months of one year are few)."""
    months = monthly_totals(fact).select("year", "month", "revenue")
    to_date = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "year",
        "month",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.sum("revenue").over(to_date).cast("double").alias("year_to_date_revenue"),
    )


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_revenue_from(LazyStar(spark, folder).facts)


def month_revenue_by(fact: DataFrame, key: str) -> DataFrame:
    """Revenue per entity ``key`` and month with the change from the entity's previous month with sales.

    Each series has one row per month with sales, so its window is bounded by
    the calendar, not by the number of sales.
    """
    months = dated(fact).groupBy(key, "year", "month").agg(
        F.sum("sale_total_price").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    previous = F.lag("revenue").over(Window.partitionBy(key).orderBy("year", "month"))
    return months.select(
        key,
        "year",
        "month",
        F.col("revenue").cast("double").alias("total_revenue"),
        F.col("orders").alias("orders_count"),
        previous.cast("double").alias("previous_revenue"),
        (F.col("revenue") - previous).cast("double").alias("revenue_delta"),
    )


def store_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return month_revenue_by(LazyStar(spark, folder).facts, "store_key")


def seller_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return month_revenue_by(LazyStar(spark, folder).facts, "seller_key")


# ------------------------------------------------------------- products


def product_abc_analysis_from(fact: DataFrame) -> DataFrame:
    """Class A, B or C per product by its place in cumulative revenue share.

    A product is A while the share of the products ahead of it is below 80%,
    B while below 95%, else C. Shares compare exactly on decimal totals; the
    running total is computed without a single-task window.
    """
    per_product = materialize(
        fact.groupBy("product_key").agg(
            F.coalesce(F.sum("sale_total_price"), F.lit(0).cast("decimal(22,2)")).alias("revenue")
        )
    )
    total = scalars(per_product.agg(F.sum("revenue").alias("total")))["total"]
    order = [F.col("revenue").desc(), F.col("product_key").asc()]
    cumulative = running_sum(per_product, order, "revenue", "through")
    with_total = cumulative.withColumn("total", F.lit(total).cast("decimal(32,2)"))
    before = F.col("through") - F.col("revenue")
    has_total = F.col("total") != 0

    def below(share: float) -> Column:
        """Whether the cumulative share before the product is less than ``share``; a negative total turns the sides."""
        bound = F.col("total") * F.lit(share).cast("decimal(3,2)")
        return F.when(F.col("total") > 0, before < bound).otherwise(before > bound)

    abc = (
        F.when(~has_total, F.lit("C"))
        .when(below(0.8), F.lit("A"))
        .when(below(0.95), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return with_total.select(
        "product_key",
        F.col("revenue").cast("double").alias("revenue"),
        F.when(has_total, F.col("revenue").cast("double") / F.col("total").cast("double")).alias("revenue_share"),
        F.when(has_total, F.col("through").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        abc.alias("abc_class"),
    )


def product_abc_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return product_abc_analysis_from(LazyStar(spark, folder).facts)


def price_history_from(keyed: DataFrame) -> DataFrame:
    """When each product's unit price was first and last seen, and on how many sale rows."""
    priced = keyed.where(F.col("sale_date").isNotNull() & F.col("product_price").isNotNull())
    return priced.groupBy("product_key", F.col("product_price").cast("decimal(12,2)").alias("price")).agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_history_from(LazyStar(spark, folder).keyed)


def sold_after_expiry_from(keyed: DataFrame) -> DataFrame:
    """Products sold after the expiry date carried on the sale row itself."""
    expired = keyed.where(F.col("sale_date") > F.col("product_expiry_date"))
    return expired.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("expired_rows"),
        F.sum(F.col("sale_quantity").cast("bigint")).alias("expired_quantity"),
        F.sum("sale_total_price").cast("double").alias("expired_revenue"),
        F.min("sale_date").alias("first_expired_sale"),
    )


def sold_after_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return sold_after_expiry_from(LazyStar(spark, folder).keyed)


def rating_sales_regression_from(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Least-squares line of units sold on rating over products, with r squared."""
    from storeledger.plans.reports import product_quality_base

    base = product_quality_base(fact, dim_products)
    x = F.col("rating").cast("double")
    y = F.col("quantity").cast("double")
    moments = base.agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("avgx"),
        F.regr_avgy(y, x).alias("avgy"),
        varies(x, y).alias("x_varies"),
        varies(y, x).alias("y_varies"),
    )
    fit = (F.col("n") >= 2) & F.col("x_varies")
    slope = F.col("sxy") / F.col("sxx")
    return moments.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(fit, slope).alias("slope"),
        F.when(fit, F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        F.when(fit & F.col("y_varies"), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r_squared"),
    )


def rating_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    s = LazyStar(spark, folder)
    return rating_sales_regression_from(s.facts, s.dim_products)


# --------------------------------------------------------------- forecast

FORECAST_MONTHS = 6
# A month with a smaller share of the median month's orders holds misdated sales and isn't history.
LEAST_SHARE_OF_MEDIAN = 0.1


def monthly_revenue_forecast_from(fact: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast monthly revenue for the next ``horizon`` months: linear trend plus a calendar-month effect.

    The trend is the least-squares line of revenue on the month index; each
    calendar month's effect is the mean residual of that month over the
    history (0 when the month never occurred). Works on the monthly series,
    one row per month with sales. Months with less than a tenth of the median
    month's orders are left out: a few sales with a placeholder date decades
    away would tilt the whole line.
    """
    totals = monthly_totals(fact)
    typical = totals.agg(F.median("orders").alias("median_orders"))
    months = (
        attach_scalar(totals, typical)
        .where(F.col("orders") >= LEAST_SHARE_OF_MEDIAN * F.col("median_orders"))
        .select(
            "year",
            "month",
            (F.col("year") * 12 + F.col("month") - 1).alias("t"),
            F.col("revenue").cast("double").alias("y"),
        )
    )
    trend = months.agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean_y"),
        F.max("t").alias("last_t"),
    )
    fitted = attach_scalar(months, trend).withColumn(
        "base", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_y"))
    )
    seasonal = fitted.groupBy("month").agg(F.avg(F.col("y") - F.col("base")).alias("effect"))
    ahead = trend.select(
        "slope", "intercept", "mean_y",
        F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t"),
    ).withColumns({"year": F.floor(F.col("t") / 12).cast("int"), "month": (F.col("t") % 12 + 1).cast("int")})
    joined = ahead.join(F.broadcast(seasonal), "month", "left")
    base = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_y"))
    effect = F.coalesce(F.col("effect"), F.lit(0.0))
    return joined.select(
        F.make_date("year", "month", F.lit(1)).alias("period_start"),
        "year",
        "month",
        base.alias("trend_revenue"),
        effect.alias("seasonal_effect"),
        (base + effect).alias("forecast_revenue"),
    )


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_revenue_forecast_from(LazyStar(spark, folder).facts)
