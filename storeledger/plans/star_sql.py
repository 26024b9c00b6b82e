"""Plain SQL statements of the star, for checking the Spark plans.

They run in DuckDB over views named after the landed tables and compute the
star the straightforward way: window functions over all rows, one survivor
per key by ``row_number``. They are independent restatements of the rules in
:mod:`storeledger.plans.star`, not used by it.
"""

from __future__ import annotations

from storeledger.schemas import CUSTOMER, ENTITIES, PRODUCT, SALE_ORDER, SELLER, STORE, SUPPLIER, WIDE_COLUMNS, Entity


def _cleaned_select() -> str:
    cols = []
    for name, type_ in WIDE_COLUMNS:
        if type_ == "string":
            cols.append(f"NULLIF(TRIM({name}, ' '), '') AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ", ".join(cols) + " FROM sales_wide"


def _key_expr(entity: Entity) -> str:
    parts = ", ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in entity.identity_columns)
    return f"sha256(concat_ws('||', {parts})) AS {entity.key}"


_DATE_KEY = "CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER)"

# CTEs ``cleaned`` and ``keyed``: cleaned wide rows with keys and date key.
KEYED_SALES_CTES = (
    f"cleaned AS ({_cleaned_select()}), "
    "keyed AS (SELECT *, "
    + ", ".join(_key_expr(e) for e in ENTITIES)
    + f", {_DATE_KEY} AS date_key FROM cleaned)"
)

SALE_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in SALE_ORDER)

# CTE ``fact``: fact rows with their measures (no sale number).
FACT_CTE = (
    "fact AS (SELECT id AS source_row_id, date_key, sale_date, customer_key, seller_key, product_key, "
    "store_key, supplier_key, CAST(sale_customer_id AS BIGINT) AS sale_customer_id, "
    "CAST(sale_seller_id AS BIGINT) AS sale_seller_id, CAST(sale_product_id AS BIGINT) AS sale_product_id, "
    "sale_quantity, CAST(sale_total_price AS DECIMAL(12,2)) AS sale_total_price, "
    "CAST(product_price AS DECIMAL(12,2)) AS product_price FROM keyed)"
)

FACT_SALES_SQL = (
    f"WITH {KEYED_SALES_CTES} "
    f"SELECT CAST(row_number() OVER (ORDER BY {SALE_ORDER_SQL}) AS BIGINT) AS sale_key, "
    "id AS source_row_id, date_key, customer_key, seller_key, product_key, store_key, supplier_key, "
    "CAST(sale_customer_id AS BIGINT) AS sale_customer_id, CAST(sale_seller_id AS BIGINT) AS sale_seller_id, "
    "CAST(sale_product_id AS BIGINT) AS sale_product_id, sale_quantity, "
    "CAST(sale_total_price AS DECIMAL(12,2)) AS sale_total_price, "
    "CAST(product_price AS DECIMAL(12,2)) AS product_price FROM keyed"
)


def _dimension_cte(entity: Entity, cte: str) -> str:
    types = dict(entity.types)
    types.update({dim: t for _, dim, t in entity.attributes})
    source = {dim: wide for wide, dim in entity.identity}
    source.update({dim: wide for wide, dim, _ in entity.attributes})
    source[entity.key] = entity.key
    cols = []
    for c in entity.columns:
        expr = source[c]
        if c in types:
            cols.append(f"CAST({expr} AS {types[c].upper()}) AS {c}")
        else:
            cols.append(f"{expr} AS {c}")
    tie = [f"{wide} ASC NULLS FIRST" for wide, _, _ in entity.attributes]
    tie += [f"{wide} ASC NULLS FIRST" for wide in entity.identity_columns]
    order = ", ".join([SALE_ORDER_SQL] + tie)
    return (
        f"{cte} AS (SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {entity.key} ORDER BY {order}) AS survivor_rank FROM keyed) WHERE survivor_rank = 1)"
    )


DIM_CUSTOMERS_CTE = _dimension_cte(CUSTOMER, "dim_customers")
DIM_SELLERS_CTE = _dimension_cte(SELLER, "dim_sellers")
DIM_PRODUCTS_CTE = _dimension_cte(PRODUCT, "dim_products")
DIM_STORES_CTE = _dimension_cte(STORE, "dim_stores")
DIM_SUPPLIERS_CTE = _dimension_cte(SUPPLIER, "dim_suppliers")

DIM_CUSTOMERS_SQL = f"WITH {KEYED_SALES_CTES}, {DIM_CUSTOMERS_CTE} SELECT * FROM dim_customers"
DIM_SELLERS_SQL = f"WITH {KEYED_SALES_CTES}, {DIM_SELLERS_CTE} SELECT * FROM dim_sellers"
DIM_PRODUCTS_SQL = f"WITH {KEYED_SALES_CTES}, {DIM_PRODUCTS_CTE} SELECT * FROM dim_products"
DIM_STORES_SQL = f"WITH {KEYED_SALES_CTES}, {DIM_STORES_CTE} SELECT * FROM dim_stores"
DIM_SUPPLIERS_SQL = f"WITH {KEYED_SALES_CTES}, {DIM_SUPPLIERS_CTE} SELECT * FROM dim_suppliers"

DIM_DATES_SQL = (
    f"SELECT DISTINCT {_DATE_KEY} AS date_key, sale_date AS date, CAST(year(sale_date) AS INTEGER) AS year, "
    "CAST(quarter(sale_date) AS INTEGER) AS quarter, CAST(month(sale_date) AS INTEGER) AS month, "
    "CAST(day(sale_date) AS INTEGER) AS day, strftime(sale_date, '%a') AS weekday "
    "FROM sales_wide WHERE sale_date IS NOT NULL"
)

CLEAN_SALES_WIDE_SQL = _cleaned_select()

# Every CTE a report needs: keyed rows, fact and the five entity dimensions.
STAR_CTES = ", ".join(
    [KEYED_SALES_CTES, FACT_CTE, DIM_CUSTOMERS_CTE, DIM_SELLERS_CTE, DIM_PRODUCTS_CTE, DIM_STORES_CTE, DIM_SUPPLIERS_CTE]
)

# Rows of each of the seven star tables.
STAR_TABLE_COUNTS_SQL = (
    f"WITH {KEYED_SALES_CTES} "
    + " UNION ALL ".join(
        f"SELECT 'dim_{e.name}s' AS table_name, CAST(COUNT(DISTINCT {e.key}) AS BIGINT) AS row_count FROM keyed"
        for e in ENTITIES
    )
    + " UNION ALL SELECT 'dim_dates', CAST(COUNT(DISTINCT sale_date) AS BIGINT) FROM keyed"
    + " UNION ALL SELECT 'fact_sales', CAST(COUNT(*) AS BIGINT) FROM keyed"
)

# The wide table as landed, every row once per occurrence.
SALES_WIDE_ROWS_SQL = "SELECT * FROM sales_wide"
