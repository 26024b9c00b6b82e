"""Plain SQL statements of the sales, customer and audit analytics, for checking the Spark plans.

DuckDB restatements over the landed tables: global windows, self-joins and
direct aggregates over sale rows.
"""

from __future__ import annotations

from storeledger.plans.sales_analytics import PIVOT_CATEGORIES
from storeledger.plans.star_sql import KEYED_SALES_CTES, STAR_CTES
from storeledger.schemas import ENTITIES, WIDE_COLUMNS, WIDE_NAMES

_DATED = (
    "dated AS (SELECT *, CAST(date_key // 10000 AS INTEGER) AS year, "
    "CAST((date_key // 100) % 100 AS INTEGER) AS month FROM fact WHERE date_key IS NOT NULL)"
)

SELLER_SALES_REPORT_SQL = f"""WITH {STAR_CTES},
t AS (SELECT seller_key, SUM(sale_total_price) AS rev, COUNT(*) AS orders,
             CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(sale_total_price) AS average FROM fact GROUP BY seller_key)
SELECT t.seller_key, concat_ws(' ', d.first_name, d.last_name) AS seller_full_name, d.country AS seller_country,
       CAST(t.rev AS DOUBLE) AS total_revenue, CAST(t.orders AS BIGINT) AS orders_count, t.average AS average_order_value,
       CAST(dense_rank() OVER (ORDER BY t.rev DESC NULLS LAST) AS BIGINT) AS seller_sales_rank
FROM t LEFT JOIN dim_sellers d ON t.seller_key = d.seller_key"""

PET_CATEGORY_SALES_SQL = f"""WITH {STAR_CTES}
SELECT p.pet_category, p.category AS product_category, CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity_sold, CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(COUNT(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2"""

WEEKDAY_SALES_SQL = f"""WITH {STAR_CTES}
SELECT strftime(sale_date, '%a') AS weekday, CAST(isodow(sale_date) AS INTEGER) AS weekday_number,
       CAST(SUM(sale_total_price) AS DOUBLE) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS orders_count,
       CAST(SUM(sale_total_price) AS DOUBLE) / COUNT(sale_total_price) AS average_order_value
FROM fact WHERE sale_date IS NOT NULL GROUP BY 1, 2"""

QUARTERLY_SALES_SQL = f"""WITH {STAR_CTES},
q AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
             SUM(sale_total_price) AS rev, SUM(CAST(sale_quantity AS BIGINT)) AS qty, COUNT(*) AS orders
      FROM fact WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT year, quarter, CAST(rev AS DOUBLE) AS total_revenue, CAST(qty AS BIGINT) AS total_quantity_sold,
       CAST(orders AS BIGINT) AS orders_count,
       CASE WHEN SUM(rev) OVER (PARTITION BY year) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY year) AS DOUBLE) END AS year_share
FROM q"""

_PIVOT_COLUMNS = ", ".join(
    f"CAST(SUM(CASE WHEN p.category = '{c}' THEN f.sale_total_price END) AS DOUBLE) AS {c.lower()}"
    for c in PIVOT_CATEGORIES
)
_PIVOT_LIST = ", ".join(f"'{c}'" for c in PIVOT_CATEGORIES)
CATEGORY_MONTH_PIVOT_SQL = f"""WITH {STAR_CTES}, {_DATED}
SELECT f.year, f.month, {_PIVOT_COLUMNS},
       CAST(SUM(CASE WHEN p.category IS NULL OR p.category NOT IN ({_PIVOT_LIST}) THEN f.sale_total_price END) AS DOUBLE)
         AS other_revenue
FROM dated f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2"""

REVENUE_CUBE_SQL = f"""WITH {STAR_CTES}
SELECT s.country AS store_country, p.category AS product_category, CAST(year(f.sale_date) AS INTEGER) AS year,
       CAST(GROUPING(s.country, p.category, year(f.sale_date)) AS INTEGER) AS grouping_id,
       CAST(SUM(f.sale_total_price) AS DOUBLE) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS orders_count
FROM fact f LEFT JOIN dim_stores s ON f.store_key = s.store_key LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY CUBE (s.country, p.category, year(f.sale_date))"""

_MONTHLY = f"{_DATED}, monthly AS (SELECT year, month, SUM(sale_total_price) AS rev FROM dated GROUP BY 1, 2)"

YEAR_OVER_YEAR_GROWTH_SQL = f"""WITH {STAR_CTES}, {_MONTHLY}
SELECT m.year, m.month, CAST(m.rev AS DOUBLE) AS total_revenue, CAST(e.rev AS DOUBLE) AS previous_year_revenue,
       CASE WHEN e.rev <> 0 THEN CAST(m.rev - e.rev AS DOUBLE) / CAST(e.rev AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly e ON e.year = m.year - 1 AND e.month = m.month"""

CUMULATIVE_REVENUE_SQL = f"""WITH {STAR_CTES}, {_MONTHLY}
SELECT year, month, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(SUM(rev) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS year_to_date_revenue
FROM monthly"""

PRODUCT_ABC_ANALYSIS_SQL = f"""WITH {STAR_CTES},
p AS (SELECT product_key, COALESCE(SUM(sale_total_price), 0) AS rev FROM fact GROUP BY product_key),
c AS (SELECT product_key, rev, SUM(rev) OVER (ORDER BY rev DESC, product_key ASC
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through, SUM(rev) OVER () AS total FROM p)
SELECT product_key, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN total > 0 THEN CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share,
       CASE WHEN total > 0 THEN CAST(through AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN through - rev < total * 0.8 THEN 'A'
            WHEN through - rev < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c"""

STORE_MONTH_REVENUE_SQL = f"""WITH {STAR_CTES}, {_DATED},
sm AS (SELECT store_key, year, month, SUM(sale_total_price) AS rev, COUNT(*) AS orders FROM dated GROUP BY 1, 2, 3)
SELECT store_key, year, month, CAST(rev AS DOUBLE) AS total_revenue, CAST(orders AS BIGINT) AS orders_count,
       CAST(lag(rev) OVER (PARTITION BY store_key ORDER BY year, month) AS DOUBLE) AS previous_revenue,
       CAST(rev - lag(rev) OVER (PARTITION BY store_key ORDER BY year, month) AS DOUBLE) AS revenue_delta
FROM sm"""

SELLER_MONTH_REVENUE_SQL = STORE_MONTH_REVENUE_SQL.replace("SELECT store_key", "SELECT seller_key").replace(
    "PARTITION BY store_key", "PARTITION BY seller_key"
)

PRICE_HISTORY_SQL = f"""WITH {KEYED_SALES_CTES}
SELECT product_key, CAST(product_price AS DECIMAL(12,2)) AS price, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, CAST(COUNT(*) AS BIGINT) AS sale_rows
FROM keyed WHERE sale_date IS NOT NULL AND product_price IS NOT NULL GROUP BY 1, 2"""

SOLD_AFTER_EXPIRY_SQL = f"""WITH {KEYED_SALES_CTES}
SELECT product_key, CAST(COUNT(*) AS BIGINT) AS expired_rows, CAST(SUM(sale_quantity) AS BIGINT) AS expired_quantity,
       CAST(SUM(sale_total_price) AS DOUBLE) AS expired_revenue, min(sale_date) AS first_expired_sale
FROM keyed WHERE sale_date > product_expiry_date GROUP BY product_key"""

RATING_SALES_REGRESSION_SQL = f"""WITH {STAR_CTES},
b AS (SELECT CAST(d.rating AS DOUBLE) AS x, CAST(t.qty AS DOUBLE) AS y
      FROM (SELECT product_key, SUM(sale_quantity) AS qty FROM fact GROUP BY product_key) t
      LEFT JOIN dim_products d ON t.product_key = d.product_key),
m AS (SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM b)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r_squared
FROM m"""

_RFM = f"""{_DATED},
rfm AS (SELECT customer_key, max(sale_date) AS last_sale_date,
               CAST((SELECT max(sale_date) FROM dated) - max(sale_date) AS INTEGER) AS recency_days,
               CAST(COUNT(*) AS BIGINT) AS frequency, CAST(SUM(sale_total_price) AS DOUBLE) AS monetary
        FROM dated GROUP BY customer_key)"""

CUSTOMER_RFM_SQL = f"WITH {STAR_CTES}, {_RFM} SELECT * FROM rfm"

CUSTOMER_RFM_SCORES_SQL = f"""WITH {STAR_CTES}, {_RFM},
r AS (SELECT customer_key,
             rank() OVER (ORDER BY recency_days DESC NULLS FIRST) AS rr,
             rank() OVER (ORDER BY frequency ASC NULLS FIRST) AS fr,
             rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS mr,
             COUNT(*) OVER () AS n FROM rfm),
s AS (SELECT customer_key, CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
             CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
             CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score FROM r)
SELECT customer_key, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code FROM s"""

_CUSTOMER_MONTHS = f"""{_DATED},
cm AS (SELECT customer_key, make_date(year, month, 1) AS month_start, SUM(sale_total_price) AS rev
       FROM dated GROUP BY 1, 2),
cohort AS (SELECT customer_key, min(month_start) AS cohort_month FROM cm GROUP BY 1)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {STAR_CTES}, {_CUSTOMER_MONTHS},
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1),
active AS (SELECT c.cohort_month,
                  CAST((year(m.month_start) - year(c.cohort_month)) * 12 + month(m.month_start) - month(c.cohort_month)
                       AS INTEGER) AS months_since,
                  COUNT(DISTINCT m.customer_key) AS active_customers
           FROM cm m JOIN cohort c ON m.customer_key = c.customer_key GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""WITH {STAR_CTES}, {_CUSTOMER_MONTHS}
SELECT CAST(year(m.month_start) AS INTEGER) AS year, CAST(month(m.month_start) AS INTEGER) AS month,
       CAST(COUNT(*) FILTER (WHERE m.month_start = c.cohort_month) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE m.month_start <> c.cohort_month) AS BIGINT) AS returning_customers,
       CAST(SUM(m.rev) FILTER (WHERE m.month_start = c.cohort_month) AS DOUBLE) AS new_revenue,
       CAST(SUM(m.rev) FILTER (WHERE m.month_start <> c.cohort_month) AS DOUBLE) AS returning_revenue
FROM cm m JOIN cohort c ON m.customer_key = c.customer_key GROUP BY 1, 2"""

REPEAT_CUSTOMER_RATE_SQL = f"""WITH {STAR_CTES}, {_DATED},
d AS (SELECT year, customer_key, COUNT(DISTINCT sale_date) AS days FROM dated GROUP BY 1, 2)
SELECT year, CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE days >= 2) AS BIGINT) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE days >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM d GROUP BY year"""


def _profile_select(index: int, name: str, type_: str) -> str:
    text = type_ == "string"
    blank = f"COUNT(*) FILTER (WHERE TRIM({name}, ' ') = '')" if text else "0"
    padded = (
        f"COUNT(*) FILTER (WHERE TRIM({name}, ' ') <> '' AND ({name} LIKE ' %' OR {name} LIKE '% '))" if text else "0"
    )
    return (
        f"SELECT '{name}' AS column_name, {index} AS column_position, CAST(COUNT(*) AS BIGINT) AS row_count, "
        f"CAST(COUNT(*) - COUNT({name}) AS BIGINT) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
        f"CAST({padded} AS BIGINT) AS padded_count, CAST(COUNT(DISTINCT {name}) AS BIGINT) AS distinct_count "
        "FROM sales_wide"
    )


DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_select(i + 1, name, type_) for i, (name, type_) in enumerate(WIDE_COLUMNS)
)

_ALL_COLUMNS = ", ".join(WIDE_NAMES)
DUPLICATE_SALE_ROWS_SQL = (
    f"SELECT {_ALL_COLUMNS}, CAST(COUNT(*) AS BIGINT) AS copies FROM sales_wide "
    f"GROUP BY ALL HAVING COUNT(*) > 1"
)
DEDUPLICATE_SALES_WIDE_SQL = f"SELECT DISTINCT {_ALL_COLUMNS} FROM sales_wide"

_DRIFT = [("customer", "customer_key", "customer_age")] + [
    ("product", "product_key", c)
    for c in (
        "product_price", "product_quantity", "product_weight", "product_description", "product_rating",
        "product_reviews", "product_release_date", "product_expiry_date",
    )
]
DIMENSION_DRIFT_AUDIT_SQL = f"WITH {KEYED_SALES_CTES} " + " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, '{attr}' AS attribute, "
    "CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS keys_with_drift, CAST(max(n) AS BIGINT) AS max_values "
    f"FROM (SELECT {key}, COUNT(DISTINCT {attr}) + MAX(CASE WHEN {attr} IS NULL THEN 1 ELSE 0 END) AS n "
    f"FROM keyed GROUP BY {key})"
    for entity, key, attr in _DRIFT
)

SOURCE_ID_KEY_CONFLICTS_SQL = f"""WITH {KEYED_SALES_CTES}
SELECT 'customer' AS entity, CAST(sale_customer_id AS BIGINT) AS source_id,
       CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS key_count, CAST(COUNT(*) AS BIGINT) AS row_count
FROM keyed WHERE sale_customer_id IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT customer_key) >= 2
UNION ALL
SELECT 'product', CAST(sale_product_id AS BIGINT), CAST(COUNT(DISTINCT product_key) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM keyed WHERE sale_product_id IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT product_key) >= 2"""

KEY_COLLISION_AUDIT_SQL = f"WITH {KEYED_SALES_CTES} " + " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, {e.key} AS entity_key, CAST(COUNT(*) AS BIGINT) AS part_lists "
    f"FROM (SELECT DISTINCT {e.key}, {', '.join(e.identity_columns)} FROM keyed) GROUP BY {e.key} HAVING COUNT(*) > 1"
    for e in ENTITIES
)

# Customer keys grouped through shared source ids or e-mails: reachability over the link graph.
CUSTOMER_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE {STAR_CTES},
links AS (
  SELECT customer_key, 'id:' || CAST(source_customer_id AS VARCHAR) AS link FROM dim_customers
  WHERE source_customer_id IS NOT NULL
  UNION
  SELECT customer_key, 'email:' || TRIM(lower(email), ' ') FROM dim_customers WHERE email IS NOT NULL),
edges AS (SELECT DISTINCT a.customer_key AS src, b.customer_key AS dst FROM links a JOIN links b ON a.link = b.link),
reach(src, dst) AS (
  SELECT customer_key, customer_key FROM dim_customers
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS customer_key, min(dst) AS group_key, CAST(COUNT(*) AS BIGINT) AS group_size FROM reach GROUP BY src"""

# Products holding at least 1% of all fact rows, with their exact row counts.
HEAVY_PRODUCTS_SQL = f"""WITH {STAR_CTES},
n AS (SELECT COUNT(*) AS n FROM fact)
SELECT product_key, CAST(COUNT(*) AS DOUBLE) AS approx_rows, CAST(COUNT(*) AS DOUBLE) / max(n.n) AS share
FROM fact CROSS JOIN n GROUP BY product_key HAVING COUNT(*) >= 0.01 * max(n.n)"""

_PRODUCT_COLUMNS = [
    "source_product_id", "name", "category", "pet_category", "price", "stock_quantity", "weight", "color",
    "size", "brand", "material", "description", "rating", "reviews", "release_date", "expiry_date",
]
_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in _PRODUCT_COLUMNS)
_PICK = ", ".join(f"CASE WHEN s.product_key IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in _PRODUCT_COLUMNS)

# The product dimension merged into the earlier published one, with the kind of change per key.
UPSERT_PRODUCT_DIMENSION_SQL = f"""WITH {STAR_CTES}
SELECT COALESCE(s.product_key, t.product_key) AS product_key, {_PICK},
       CASE WHEN t.product_key IS NULL THEN 'inserted' WHEN s.product_key IS NULL THEN 'kept'
            WHEN {_SAME} THEN 'unchanged' ELSE 'updated' END AS change
FROM dim_products s FULL OUTER JOIN product_snapshot t ON s.product_key = t.product_key"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {STAR_CTES},
c AS (SELECT customer_key, CAST(SUM(sale_total_price) AS DOUBLE) AS total_revenue, min(sale_date) AS first_sale_date,
             CAST(COUNT(DISTINCT date_trunc('month', sale_date)) AS BIGINT) AS months_active,
             CAST(date_diff('month', min(sale_date), (SELECT max(sale_date) FROM fact)) + 1 AS INTEGER) AS months_since_first
      FROM fact GROUP BY customer_key)
SELECT *, total_revenue / months_since_first AS average_monthly_spend FROM c"""
