"""Plain SQL statements of the six reports and the questions read from them.

DuckDB restatements over the landed tables for checking the Spark plans:
global window functions, joins back of subtotals, no shortcuts.
"""

from __future__ import annotations

from storeledger.plans.star_sql import STAR_CTES

_PRODUCT_SALES_BODY = """
product_totals AS (
  SELECT product_key, SUM(CAST(sale_quantity AS BIGINT)) AS qty, SUM(sale_total_price) AS rev
  FROM fact GROUP BY product_key),
product_joined AS (
  SELECT t.*, d.source_product_id, d.name, d.category, d.pet_category, d.brand, d.rating, d.reviews
  FROM product_totals t LEFT JOIN dim_products d ON t.product_key = d.product_key),
category_totals AS (
  SELECT category, SUM(rev) AS category_rev FROM product_joined WHERE category IS NOT NULL GROUP BY category),
product_sales AS (
  SELECT j.product_key, j.source_product_id, j.name AS product_name, j.category AS product_category,
         j.pet_category, j.brand AS product_brand, CAST(j.qty AS BIGINT) AS total_quantity_sold,
         CAST(j.rev AS DOUBLE) AS total_revenue, CAST(j.rating AS DOUBLE) AS avg_rating,
         CAST(j.reviews AS BIGINT) AS reviews_count,
         CAST(dense_rank() OVER (ORDER BY j.qty DESC NULLS LAST, j.rev DESC NULLS LAST) AS BIGINT) AS product_sales_rank,
         CAST(CASE WHEN j.category IS NULL THEN 0 ELSE c.category_rev END AS DOUBLE) AS category_total_revenue
  FROM product_joined j LEFT JOIN category_totals c ON j.category = c.category)
"""

PRODUCT_SALES_REPORT_SQL = f"WITH {STAR_CTES}, {_PRODUCT_SALES_BODY} SELECT * FROM product_sales"
TOP_PRODUCTS_SQL = f"WITH {STAR_CTES}, {_PRODUCT_SALES_BODY} SELECT * FROM product_sales WHERE product_sales_rank <= 10"
PRODUCT_RATINGS_SQL = (
    f"WITH {STAR_CTES}, {_PRODUCT_SALES_BODY} "
    "SELECT product_key, product_name, avg_rating, reviews_count FROM product_sales"
)

_CUSTOMER_SALES_BODY = """
customer_totals AS (
  SELECT customer_key, SUM(sale_total_price) AS rev, COUNT(*) AS orders,
         CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(sale_total_price) AS average
  FROM fact GROUP BY customer_key),
country_heads AS (
  SELECT country, COUNT(DISTINCT customer_key) AS heads FROM dim_customers WHERE country IS NOT NULL GROUP BY country),
customer_sales AS (
  SELECT t.customer_key, d.source_customer_id, concat_ws(' ', d.first_name, d.last_name) AS customer_full_name,
         d.country AS customer_country, CAST(t.rev AS DOUBLE) AS total_purchase_amount,
         CAST(t.orders AS BIGINT) AS orders_count, t.average AS average_order_value,
         CAST(dense_rank() OVER (ORDER BY t.rev DESC NULLS LAST) AS BIGINT) AS customer_sales_rank,
         CAST(CASE WHEN d.country IS NULL THEN 0 ELSE h.heads END AS BIGINT) AS country_customer_count
  FROM customer_totals t LEFT JOIN dim_customers d ON t.customer_key = d.customer_key
  LEFT JOIN country_heads h ON d.country = h.country)
"""

CUSTOMER_SALES_REPORT_SQL = f"WITH {STAR_CTES}, {_CUSTOMER_SALES_BODY} SELECT * FROM customer_sales"
TOP_CUSTOMERS_SQL = f"WITH {STAR_CTES}, {_CUSTOMER_SALES_BODY} SELECT * FROM customer_sales WHERE customer_sales_rank <= 10"
CUSTOMER_AVERAGE_ORDER_SQL = (
    f"WITH {STAR_CTES}, {_CUSTOMER_SALES_BODY} "
    "SELECT customer_key, customer_full_name, average_order_value FROM customer_sales"
)
CUSTOMERS_BY_COUNTRY_SQL = (
    f"WITH {STAR_CTES} SELECT country AS customer_country, COUNT(*) AS customer_count "
    "FROM dim_customers GROUP BY country"
)

_TIME_SALES_BODY = """
monthly AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
         SUM(sale_total_price) AS rev, SUM(CAST(sale_quantity AS BIGINT)) AS qty, COUNT(*) AS orders,
         CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(sale_total_price) AS average
  FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2),
time_sales AS (
  SELECT make_date(year, month, 1) AS period_start, year, month, CAST(rev AS DOUBLE) AS total_revenue,
         CAST(qty AS BIGINT) AS total_quantity_sold, CAST(orders AS BIGINT) AS orders_count,
         average AS average_order_value,
         CAST(lag(rev) OVER (ORDER BY year, month) AS DOUBLE) AS previous_month_revenue,
         CAST(rev - lag(rev) OVER (ORDER BY year, month) AS DOUBLE) AS revenue_delta,
         CAST(SUM(rev) OVER (PARTITION BY year) AS DOUBLE) AS yearly_total_revenue
  FROM monthly)
"""

TIME_SALES_REPORT_SQL = f"WITH {STAR_CTES}, {_TIME_SALES_BODY} SELECT * FROM time_sales"
SALES_TRENDS_SQL = (
    f"WITH {STAR_CTES}, {_TIME_SALES_BODY} "
    "SELECT year, month, period_start, total_revenue, yearly_total_revenue FROM time_sales"
)
PERIOD_COMPARISON_SQL = (
    f"WITH {STAR_CTES}, {_TIME_SALES_BODY} "
    "SELECT year, month, total_revenue, previous_month_revenue, revenue_delta FROM time_sales"
)
MONTHLY_AVERAGE_ORDER_SQL = (
    f"WITH {STAR_CTES}, {_TIME_SALES_BODY} SELECT year, month, average_order_value FROM time_sales"
)

_STORE_SALES_BODY = """
store_totals AS (
  SELECT store_key, SUM(sale_total_price) AS rev, COUNT(*) AS orders,
         CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(sale_total_price) AS average
  FROM fact GROUP BY store_key),
store_joined AS (
  SELECT t.*, d.name, d.city, d.state, d.country FROM store_totals t LEFT JOIN dim_stores d ON t.store_key = d.store_key),
city_totals AS (
  SELECT city, country, SUM(rev) AS city_rev FROM store_joined
  WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY city, country),
country_totals AS (
  SELECT country, SUM(rev) AS country_rev FROM store_joined WHERE country IS NOT NULL GROUP BY country),
store_sales AS (
  SELECT j.store_key, j.name AS store_name, j.city AS store_city, j.state AS store_state, j.country AS store_country,
         CAST(j.rev AS DOUBLE) AS total_revenue, CAST(j.orders AS BIGINT) AS orders_count, j.average AS average_order_value,
         CAST(dense_rank() OVER (ORDER BY j.rev DESC NULLS LAST) AS BIGINT) AS store_sales_rank,
         CAST(CASE WHEN j.city IS NULL OR j.country IS NULL THEN 0 ELSE ci.city_rev END AS DOUBLE) AS city_revenue,
         CAST(CASE WHEN j.country IS NULL THEN 0 ELSE co.country_rev END AS DOUBLE) AS country_revenue
  FROM store_joined j LEFT JOIN city_totals ci ON j.city = ci.city AND j.country = ci.country
  LEFT JOIN country_totals co ON j.country = co.country)
"""

STORE_SALES_REPORT_SQL = f"WITH {STAR_CTES}, {_STORE_SALES_BODY} SELECT * FROM store_sales"
TOP_STORES_SQL = f"WITH {STAR_CTES}, {_STORE_SALES_BODY} SELECT * FROM store_sales WHERE store_sales_rank <= 5"
STORE_AVERAGE_ORDER_SQL = (
    f"WITH {STAR_CTES}, {_STORE_SALES_BODY} SELECT store_key, store_name, average_order_value FROM store_sales"
)
SALES_BY_CITY_COUNTRY_SQL = f"""WITH {STAR_CTES}, {_STORE_SALES_BODY}
SELECT country AS store_country, city AS store_city, CAST(GROUPING(country, city) AS INTEGER) AS grouping_id,
       CAST(SUM(rev) AS DOUBLE) AS total_revenue, CAST(SUM(orders) AS BIGINT) AS orders_count
FROM store_joined GROUP BY ROLLUP (country, city)"""

_SUPPLIER_SALES_BODY = """
supplier_totals AS (
  SELECT supplier_key, SUM(sale_total_price) AS rev, SUM(CAST(sale_quantity AS BIGINT)) AS qty,
         CAST(SUM(product_price) AS DOUBLE) / COUNT(product_price) AS average_price
  FROM fact GROUP BY supplier_key),
supplier_joined AS (
  SELECT t.*, d.name, d.city, d.country FROM supplier_totals t LEFT JOIN dim_suppliers d ON t.supplier_key = d.supplier_key),
supplier_country_totals AS (
  SELECT country, SUM(rev) AS country_rev FROM supplier_joined WHERE country IS NOT NULL GROUP BY country),
supplier_sales AS (
  SELECT j.supplier_key, j.name AS supplier_name, j.city AS supplier_city, j.country AS supplier_country,
         CAST(j.rev AS DOUBLE) AS total_revenue, CAST(j.qty AS BIGINT) AS total_quantity_sold,
         j.average_price AS average_product_price,
         CAST(dense_rank() OVER (ORDER BY j.rev DESC NULLS LAST) AS BIGINT) AS supplier_sales_rank,
         CAST(CASE WHEN j.country IS NULL THEN 0 ELSE c.country_rev END AS DOUBLE) AS country_revenue
  FROM supplier_joined j LEFT JOIN supplier_country_totals c ON j.country = c.country)
"""

SUPPLIER_SALES_REPORT_SQL = f"WITH {STAR_CTES}, {_SUPPLIER_SALES_BODY} SELECT * FROM supplier_sales"
TOP_SUPPLIERS_SQL = f"WITH {STAR_CTES}, {_SUPPLIER_SALES_BODY} SELECT * FROM supplier_sales WHERE supplier_sales_rank <= 5"
SUPPLIER_AVERAGE_PRICE_SQL = (
    f"WITH {STAR_CTES}, {_SUPPLIER_SALES_BODY} "
    "SELECT supplier_key, supplier_name, average_product_price FROM supplier_sales"
)
SALES_BY_SUPPLIER_COUNTRY_SQL = (
    f"WITH {STAR_CTES}, {_SUPPLIER_SALES_BODY} "
    "SELECT country AS supplier_country, CAST(SUM(rev) AS DOUBLE) AS total_revenue FROM supplier_joined GROUP BY country"
)
REVENUE_BY_CATEGORY_SQL = (
    f"WITH {STAR_CTES}, {_PRODUCT_SALES_BODY} "
    "SELECT category AS product_category, CAST(SUM(rev) AS DOUBLE) AS total_revenue FROM product_joined GROUP BY category"
)

_PRODUCT_QUALITY_BODY = """
quality_base AS (
  SELECT t.product_key, d.source_product_id, d.name, d.category, CAST(d.rating AS DOUBLE) AS rating,
         CAST(d.reviews AS BIGINT) AS reviews, t.qty, t.rev
  FROM (SELECT product_key, SUM(CAST(sale_quantity AS BIGINT)) AS qty, SUM(sale_total_price) AS rev
        FROM fact GROUP BY product_key) t
  LEFT JOIN dim_products d ON t.product_key = d.product_key),
moments AS (
  SELECT regr_sxy(CAST(qty AS DOUBLE), rating) AS sxy, regr_sxx(CAST(qty AS DOUBLE), rating) AS sxx,
         regr_syy(CAST(qty AS DOUBLE), rating) AS syy FROM quality_base),
product_quality AS (
  SELECT b.product_key, b.source_product_id, b.name AS product_name, b.category AS product_category,
         b.rating, b.reviews AS reviews_count, CAST(b.qty AS BIGINT) AS total_quantity_sold,
         CAST(b.rev AS DOUBLE) AS total_revenue,
         CAST(dense_rank() OVER (ORDER BY b.rating DESC NULLS LAST) AS BIGINT) AS highest_rating_rank,
         CAST(dense_rank() OVER (ORDER BY b.rating ASC NULLS LAST) AS BIGINT) AS lowest_rating_rank,
         CAST(dense_rank() OVER (ORDER BY b.reviews DESC NULLS LAST) AS BIGINT) AS reviews_rank,
         CASE WHEN m.sxx > 0 AND m.syy > 0 THEN m.sxy / sqrt(m.sxx * m.syy) END AS rating_sales_correlation
  FROM quality_base b CROSS JOIN moments m)
"""

PRODUCT_QUALITY_REPORT_SQL = f"WITH {STAR_CTES}, {_PRODUCT_QUALITY_BODY} SELECT * FROM product_quality"
RATING_EXTREMES_SQL = (
    f"WITH {STAR_CTES}, {_PRODUCT_QUALITY_BODY} SELECT * FROM product_quality "
    "WHERE rating IS NOT NULL AND (highest_rating_rank = 1 OR lowest_rating_rank = 1)"
)
MOST_REVIEWED_PRODUCTS_SQL = (
    f"WITH {STAR_CTES}, {_PRODUCT_QUALITY_BODY} SELECT * FROM product_quality WHERE reviews_rank <= 10"
)
RATING_SALES_CORRELATION_SQL = (
    f"WITH {STAR_CTES}, {_PRODUCT_QUALITY_BODY} "
    "SELECT CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS rating_sales_correlation FROM moments"
)

# Rows of each of the six reports.
REPORT_TABLE_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT 'report_product_sales' AS table_name, CAST(COUNT(DISTINCT product_key) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'report_customer_sales', CAST(COUNT(DISTINCT customer_key) AS BIGINT) FROM fact
UNION ALL SELECT 'report_time_sales', CAST(COUNT(DISTINCT date_key // 100) AS BIGINT) FROM fact
UNION ALL SELECT 'report_store_sales', CAST(COUNT(DISTINCT store_key) AS BIGINT) FROM fact
UNION ALL SELECT 'report_supplier_sales', CAST(COUNT(DISTINCT supplier_key) AS BIGINT) FROM fact
UNION ALL SELECT 'report_product_quality', CAST(COUNT(DISTINCT product_key) AS BIGINT) FROM fact"""

# Monthly revenue, units and orders of dated sales (the streaming totals' final state).
MONTHLY_TOTALS_SQL = (
    f"WITH {STAR_CTES}, {_TIME_SALES_BODY} "
    "SELECT year, month, total_revenue, total_quantity_sold, orders_count FROM time_sales"
)

# Published tables by namespace after the star and report builds.
TABLE_CATALOG_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"('star', '{t}')"
        for t in ("dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers", "dim_dates", "fact_sales")
    )
    + ", "
    + ", ".join(
        f"('reports', '{t}')"
        for t in (
            "report_product_sales", "report_customer_sales", "report_time_sales",
            "report_store_sales", "report_supplier_sales", "report_product_quality",
        )
    )
    + ") AS t(namespace, table_name)"
)
